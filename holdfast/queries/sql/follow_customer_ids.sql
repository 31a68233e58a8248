WITH RECURSIVE departures AS (
    SELECT DISTINCT change_seq, old_customer_id, customer_id AS new_id,
                    operation_type = 'DELETE' AS is_delete
    FROM customer_changes
    WHERE operation_type = 'DELETE' OR operation_type = 'UPDATE' AND customer_id <> old_customer_id
),
walk (customer_id, final_customer_id, id_changes, deleted, seen) AS (
    SELECT customer_id, customer_id, 0::BIGINT, false, NULL::BIGINT FROM dim_customers
    UNION ALL
    SELECT customer_id, if(is_delete, final_customer_id, new_id),
           id_changes + if(is_delete, 0, 1), is_delete, change_seq
    FROM walk JOIN departures ON old_customer_id = final_customer_id
    WHERE NOT deleted AND (seen IS NULL OR change_seq > seen)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq) = 1
)
SELECT * EXCLUDE (seen)
FROM walk
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seen DESC NULLS LAST) = 1

WITH logged AS (
    SELECT record_reference AS customer_id,
           count(*) OVER same_id AS entries,
           count(*) FILTER (operation_type = 'INSERT') OVER same_id AS inserts,
           operation_type AS last_operation,
           changed_at AS last_changed_at
    FROM audit_log
    WHERE record_reference IS NOT NULL
    WINDOW same_id AS (PARTITION BY record_reference)
    QUALIFY audit_id = max(audit_id) OVER same_id
)
SELECT customer_id,
       CASE WHEN customer_sk IS NOT NULL AND ifnull(inserts, 0) = 0 THEN 'no_insert_entry'
            WHEN customer_sk IS NOT NULL AND last_operation = 'DELETE' THEN 'deleted_but_present'
            WHEN customer_sk IS NULL AND last_operation IS DISTINCT FROM 'DELETE'
                THEN 'gone_without_delete' END AS finding,
       ifnull(entries, 0) AS entries, last_operation, last_changed_at
FROM dim_customers FULL JOIN logged USING (customer_id)
WHERE finding IS NOT NULL

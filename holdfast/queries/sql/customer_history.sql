SELECT customer_id,
       count(change_seq) FILTER (NOT removed) OVER in_order AS version_no,
       country, city, customer_status,
       changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to,
       lead(change_seq) OVER in_order IS NULL AS is_current
FROM {customer_events}
WINDOW in_order AS (PARTITION BY id ORDER BY change_seq NULLS FIRST)
QUALIFY NOT removed

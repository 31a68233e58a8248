WITH stored (table_name, record_id) AS (
    SELECT 'raw_customers', lower(customer_id) FROM dim_customers
    UNION ALL SELECT 'raw_transactions', lower(transaction_id) FROM fact_transactions
    UNION ALL SELECT 'raw_customer_activity', lower(activity_id) FROM fact_customer_activity
    UNION ALL SELECT 'raw_support_tickets', lower(ticket_id) FROM fact_support_interactions
)
SELECT table_name, record_id, feed_rows, ifnull(stored_rows, 0) AS stored_rows
FROM (SELECT table_name, lower(record_id) AS record_id, count(*) AS feed_rows
      FROM {feed_rows} GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) AS stored_rows FROM stored GROUP BY ALL) USING (table_name, record_id)
WHERE record_id IS NOT NULL AND (feed_rows > 1 OR stored_rows > 0)

WITH facts (table_name, day, created_at) AS (
    SELECT 'fact_transactions', transaction_date, created_at FROM fact_transactions
    UNION ALL SELECT 'fact_customer_activity', activity_date, created_at FROM fact_customer_activity
    UNION ALL SELECT 'fact_support_interactions', ticket_date, created_at
              FROM fact_support_interactions
)
SELECT table_name,
       date_trunc('month', day)::DATE AS event_month,
       count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay IN (0, 1)) AS on_time_rows,
       count(*) FILTER (delay BETWEEN 2 AND 30) AS late_rows,
       count(*) FILTER (delay > 30) AS very_late_rows,
       max(delay)::INTEGER AS max_lag_days
FROM (SELECT *, created_at::DATE - day AS delay FROM facts)
WHERE delay IS NOT NULL
GROUP BY ALL

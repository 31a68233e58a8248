WITH arrivals AS (
    SELECT customer_id, created_at FROM fact_transactions
    UNION ALL SELECT customer_id, created_at FROM fact_customer_activity
    UNION ALL SELECT customer_id, created_at FROM fact_support_interactions
)
SELECT *
FROM {risk_summary}
LEFT JOIN (
    SELECT customer_id,
           max(if(created_at >= '2026-06-16', 3, if(created_at >= '2026-06-01', 2, 1))) AS last_load
    FROM arrivals
    GROUP BY customer_id
) USING (customer_id)

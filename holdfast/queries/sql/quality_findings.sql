WITH scored AS {scored_customers},
found (check_id, violations) AS (
    SELECT 1, count(*) FROM dim_customers ANTI JOIN scored USING (customer_id)
    UNION ALL SELECT 2, count(*) FROM scored WHERE score NOT BETWEEN 0 AND 100
    UNION ALL SELECT 3, count(*) FROM scored WHERE probability NOT BETWEEN 0 AND 1
    UNION ALL SELECT 4, count(*) FROM scored
              WHERE risk_level NOT IN ('HIGH RISK', 'MEDIUM RISK', 'LOW RISK')
    UNION ALL SELECT 5, count(*) FROM retention_interventions
              WHERE intervention_priority NOT IN ('CRITICAL', 'HIGH', 'NORMAL')
    UNION ALL SELECT 6, count(DISTINCT customer_id)
              FROM (FROM scored QUALIFY count(*) OVER (PARTITION BY customer_id) > 1)
    UNION ALL SELECT 7, count(*) FROM fact_transactions ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 8, count(*) FILTER (amount < 0) FROM fact_transactions
    UNION ALL SELECT 9, greatest(count(*) - (SELECT count(*) FROM audit_log), 0) FROM dim_customers
    UNION ALL SELECT 10, count(*) FROM {history_months}
              ANTI JOIN fact_transactions ON month_start = date_trunc('month', transaction_date)
)
SELECT *, violations = 0 AND (check_id NOT IN (2, 3) OR EXISTS (FROM scored)) AS passed
FROM found

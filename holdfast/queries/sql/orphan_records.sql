WITH mentions AS (
    SELECT 'fact_transactions' AS table_name, customer_id, created_at FROM fact_transactions
    UNION ALL SELECT 'fact_customer_activity', customer_id, created_at FROM fact_customer_activity
    UNION ALL SELECT 'fact_support_interactions', customer_id, created_at
              FROM fact_support_interactions
    UNION ALL SELECT 'retention_interventions', customer_id, created_at FROM retention_interventions
)
SELECT table_name, customer_id,
       count(*) AS row_count,
       max(created_at) AS last_arrival,
       EXISTS (FROM audit_log WHERE operation_type = 'DELETE' AND record_reference = customer_id)
           AS deletion_logged
FROM mentions ANTI JOIN dim_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY table_name, customer_id

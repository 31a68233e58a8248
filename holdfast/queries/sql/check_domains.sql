WITH used (table_name, column_name, bad_value, customer_id, allowed) AS (
    SELECT 'retention_interventions', 'intervention_priority', intervention_priority, customer_id,
           ['CRITICAL', 'HIGH', 'NORMAL']
    FROM retention_interventions
    UNION ALL
    SELECT 'retention_interventions', 'intervention_status', intervention_status, customer_id,
           ['PENDING', 'OPEN', 'IN_PROGRESS', 'CLOSED', 'DISMISSED']
    FROM retention_interventions
    UNION ALL
    SELECT 'fact_transactions', 'payment_status', payment_status, customer_id, ['SUCCESS', 'FAILED']
    FROM fact_transactions
    UNION ALL
    SELECT 'fact_transactions', 'subscription_type', subscription_type, customer_id,
           ['Basic', 'Premium', 'Enterprise']
    FROM fact_transactions
    UNION ALL
    SELECT 'fact_support_interactions', 'priority_level', priority_level, customer_id,
           ['LOW', 'MEDIUM', 'HIGH']
    FROM fact_support_interactions
)
SELECT table_name, column_name, bad_value,
       count(*) AS row_count,
       count(DISTINCT customer_id) AS customers
FROM used
WHERE NOT list_contains(allowed, bad_value)
GROUP BY ALL

WITH sound_payments AS (
    FROM fact_transactions SEMI JOIN dim_customers USING (customer_id)
    WHERE amount IS NULL OR amount >= 0
),
sound_actions AS (
    FROM retention_interventions
    WHERE ifnull(intervention_priority IN ('CRITICAL', 'HIGH', 'NORMAL'), true)
)
SELECT 'as_is' AS attempt, 0::BIGINT AS set_aside_rows, * FROM {gate_result}
UNION ALL
SELECT 'repaired',
       (SELECT count(*) FROM fact_transactions) - (SELECT count(*) FROM sound_payments)
       + (SELECT count(*) FROM retention_interventions) - (SELECT count(*) FROM sound_actions),
       *
FROM (
    WITH fact_transactions AS (FROM sound_payments), retention_interventions AS (FROM sound_actions)
    FROM {gate_result}
)

WITH all_customers AS {loaded_customers},
all_payments AS (
    FROM fact_transactions
    UNION ALL BY NAME FROM {payment_outcomes_after_customers} WHERE outcome = 'loaded'
),
all_sessions AS (
    FROM fact_customer_activity
    UNION ALL BY NAME FROM {session_load_outcomes} WHERE outcome = 'loaded'
),
all_tickets AS (
    FROM fact_support_interactions
    UNION ALL BY NAME FROM {ticket_load_outcomes} WHERE outcome = 'loaded'
),
scored AS (
    WITH dim_customers AS (FROM all_customers),
         fact_transactions AS (FROM all_payments),
         fact_customer_activity AS (FROM all_sessions),
         fact_support_interactions AS (FROM all_tickets)
    FROM {scored_customers}
),
raised AS (SELECT customer_id, count(*) AS escalations FROM all_tickets WHERE escalated GROUP BY 1)
SELECT customer_id,
       outcome IS NOT NULL AS is_new,
       score::DECIMAL(5, 2) AS churn_risk_score,
       risk_level,
       loss::DECIMAL(12, 2) AS estimated_monthly_revenue_loss,
       ifnull(escalations, 0) AS new_escalations,
       if(score >= 50 AND escalations IS NULL
          AND customer_id NOT IN (SELECT customer_id FROM {active_interventions}), offer, NULL)
           AS intervention_type
FROM scored LEFT JOIN raised USING (customer_id)

SELECT customer_id, inactivity_days, avg_monthly_spend,
       failed_payments::INTEGER AS failed_payments,
       support_ticket_count::INTEGER AS support_ticket_count,
       avg_session_duration,
       score::DECIMAL(5, 2) AS churn_risk_score,
       risk_level,
       TIMESTAMP '2026-06-30 23:59:59' AS feature_generated_at
FROM {scored_customers}

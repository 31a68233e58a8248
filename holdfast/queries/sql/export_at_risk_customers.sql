SELECT customer_id, risk_level,
       score::DECIMAL(5, 2) AS churn_risk_score,
       inactivity_days,
       failed_payments::INTEGER AS failed_payments,
       support_ticket_count::INTEGER AS support_ticket_count,
       avg_monthly_spend,
       row_number() OVER (ORDER BY score DESC, customer_id) AS row_no
FROM {scored_customers}
WHERE score >= 50

SELECT customer_id, inactivity_days, failed_payments, support_ticket_count,
       score AS churn_risk_score, risk_level
FROM {scored_customers}

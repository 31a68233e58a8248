SELECT customer_id,
       probability::DECIMAL(5, 2) AS predicted_churn_probability,
       loss::DECIMAL(12, 2) AS estimated_monthly_revenue_loss,
       TIMESTAMP '2026-06-30 23:59:59' AS risk_generated_at
FROM {scored_customers}

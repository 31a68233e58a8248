SELECT customer_id, churn_risk_score, risk_level, predicted_churn_probability,
       estimated_monthly_revenue_loss, intervention_type, intervention_priority
FROM {feature_values}
JOIN {revenue_values} USING (customer_id)
LEFT JOIN {new_offers} USING (customer_id)

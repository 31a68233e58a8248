SELECT customer_id, country,
       row_number() OVER (PARTITION BY country ORDER BY loss DESC, customer_id)::INTEGER
           AS loss_rank,
       score::DECIMAL(5, 2) AS churn_risk_score,
       loss::DECIMAL(12, 2) AS estimated_monthly_revenue_loss,
       sum(loss) OVER (PARTITION BY country)::DECIMAL(22, 2) AS country_loss
FROM {scored_customers}
WHERE score >= 50
QUALIFY loss_rank <= 100

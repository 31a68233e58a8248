SELECT risk_level,
       count(*) AS customer_count,
       CAST((CAST(200 * sum(score) AS HUGEINT) + sign(sum(score)) * count(*))
            // (2 * count(*)) * 0.01 AS DECIMAL(12, 2)) AS avg_risk_score,
       sum(avg_monthly_spend)::DECIMAL(22, 2) AS monthly_revenue_exposure,
       (12 * monthly_revenue_exposure)::DECIMAL(22, 2) AS annual_revenue_exposure
FROM {scored_customers}
GROUP BY risk_level

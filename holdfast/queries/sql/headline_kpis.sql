WITH counted AS (
    SELECT count(*) AS n,
           count(*) FILTER (risk_level = 'HIGH RISK') AS high,
           count(*) FILTER (risk_level = 'MEDIUM RISK') AS medium,
           ifnull(sum(avg_monthly_spend) FILTER (score >= 50), 0) AS spend
    FROM {scored_customers}
)
SELECT n AS customers_scored,
       high AS high_risk_customers,
       ((2000 * high + n) // nullif(2 * n, 0) * 0.1)::DECIMAL(4, 1) AS high_risk_pct,
       medium AS medium_risk_customers,
       ((2000 * medium + n) // nullif(2 * n, 0) * 0.1)::DECIMAL(4, 1) AS medium_risk_pct,
       (12 * spend)::DECIMAL(22, 2) AS annual_revenue_exposure
FROM counted

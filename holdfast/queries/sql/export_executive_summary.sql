SELECT risk_level,
       customer_count AS customers,
       avg_risk_score AS avg_score,
       monthly_revenue_exposure AS monthly_exposure,
       annual_revenue_exposure AS annual_exposure,
       row_number() OVER (ORDER BY annual_revenue_exposure DESC, risk_level) AS row_no
FROM {executive_dashboard}

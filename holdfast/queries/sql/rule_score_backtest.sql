SELECT if(churn_risk_score < 50, 'LOW RISK', if(churn_risk_score < 80, 'MEDIUM RISK', 'HIGH RISK'))
           AS risk_level,
       count(*) AS customers,
       count(*) FILTER (churned) AS churned_customers,
       churned_customers / customers AS churn_rate,
       avg(churn_risk_score) / 100 AS predicted_rate,
       sum(round(avg_monthly_spend::DECIMAL(22, 2) * churn_risk_score * 0.01, 2))::DECIMAL(22, 2)
           AS predicted_loss,
       sum(if(churned, avg_monthly_spend, 0))::DECIMAL(22, 2) AS actual_loss
FROM {historical_churn_outcomes}
GROUP BY risk_level

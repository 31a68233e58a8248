SELECT DISTINCT churn_risk_score AS threshold,
       count(*) OVER at_or_above AS flagged,
       count(*) FILTER (churned) OVER at_or_above AS caught,
       sum(if(churned, avg_monthly_spend, 0)) OVER at_or_above::DECIMAL(22, 2) AS caught_spend,
       caught / flagged AS hit_rate,
       caught / nullif(count(*) FILTER (churned) OVER (), 0) AS recall
FROM {historical_churn_outcomes}
WINDOW at_or_above AS (ORDER BY churn_risk_score DESC)

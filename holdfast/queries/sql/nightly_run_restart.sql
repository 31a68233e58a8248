-- A week adds 7 days of inactivity, which are worth 2.45 points.
WITH sizes AS (
    SELECT count(*) AS customers,
           count(*) FILTER (score >= 50) AS at_risk,
           count(*) FILTER (score >= 47.55) AS at_risk_later,
           count(*) FILTER (score >= 50 AND NOT blocked) AS queued,
           count(*) FILTER (score >= 47.55 AND NOT blocked) AS queued_later,
           (SELECT count(*) FROM retention_interventions) AS queue
    FROM (SELECT score, customer_id IN (SELECT customer_id FROM {active_interventions}) AS blocked
          FROM {scored_customers})
)
SELECT unnest([1, 2, 3, 4]) AS attempt,
       customers AS summary_rows,
       customers AS feature_rows,
       unnest([0, customers, customers, customers]) AS revenue_rows,
       unnest([at_risk, at_risk, at_risk, at_risk_later]) AS at_risk_customers,
       queue + unnest([0, queued, queued, queued_later]) AS queue_rows
FROM sizes

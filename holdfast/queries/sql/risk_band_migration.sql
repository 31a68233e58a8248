WITH history AS {score_history}
SELECT now.snapshot_date,
       ifnull(before.risk_level, 'NEW') AS from_level,
       now.risk_level AS to_level,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY now.snapshot_date, before.risk_level) AS share,
       sum(now.churn_risk_score - before.churn_risk_score)::DECIMAL(22, 2) AS score_change
FROM history now
LEFT JOIN history before
       ON before.customer_id = now.customer_id
      AND last_day(before.snapshot_date + 1) = now.snapshot_date
GROUP BY now.snapshot_date, before.risk_level, now.risk_level

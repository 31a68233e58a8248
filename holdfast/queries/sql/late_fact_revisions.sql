WITH known AS (
    SELECT *,
           least(100,
                 0.35 * ifnull(snapshot_date - (
                     SELECT max(activity_date) FROM fact_customer_activity a
                     WHERE a.customer_id = h.customer_id AND activity_date <= snapshot_date
                       AND ifnull(created_at::DATE <= snapshot_date, true)), 999)
                 + 15 * (SELECT count(*) FROM fact_transactions p
                         WHERE p.customer_id = h.customer_id AND transaction_date <= snapshot_date
                           AND ifnull(created_at::DATE <= snapshot_date, true)
                           AND payment_status = 'FAILED')
                 + 10 * (SELECT count(*) FROM fact_support_interactions t
                         WHERE t.customer_id = h.customer_id AND ticket_date <= snapshot_date
                           AND ifnull(created_at::DATE <= snapshot_date, true))) AS score
    FROM {score_history} h
)
SELECT snapshot_date,
       if(score < 50, 'LOW RISK', if(score < 80, 'MEDIUM RISK', 'HIGH RISK')) AS known_level,
       risk_level AS revised_level,
       count(*) AS customers,
       sum(churn_risk_score - score)::DECIMAL(22, 2) AS score_change
FROM known
GROUP BY ALL

WITH snapshots AS (
    SELECT customer_id, last_day(month_start) AS snapshot_date
    FROM dim_customers
    JOIN {history_months} ON signup_date IS NULL OR signup_date <= last_day(month_start)
),
signals AS (
    SELECT *,
           ifnull(snapshot_date - (SELECT max(activity_date) FROM fact_customer_activity a
                                   WHERE a.customer_id = s.customer_id
                                     AND activity_date <= snapshot_date), 999)::INTEGER
               AS inactivity_days,
           (SELECT count(*) FROM fact_transactions p
            WHERE p.customer_id = s.customer_id AND transaction_date <= snapshot_date
              AND payment_status = 'FAILED') AS failed_payments,
           (SELECT count(*) FROM fact_support_interactions t
            WHERE t.customer_id = s.customer_id AND ticket_date <= snapshot_date)
               AS support_ticket_count
    FROM snapshots s
)
SELECT *,
       least(0.35 * inactivity_days + 15 * failed_payments + 10 * support_ticket_count, 100)
           ::DECIMAL(5, 2) AS churn_risk_score,
       if(churn_risk_score < 50, 'LOW RISK', if(churn_risk_score < 80, 'MEDIUM RISK', 'HIGH RISK'))
           AS risk_level
FROM signals

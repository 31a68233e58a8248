WITH payments_then AS (FROM fact_transactions WHERE transaction_date <= DATE '2026-04-01'),
sessions_then AS (FROM fact_customer_activity WHERE activity_date <= DATE '2026-04-01'),
tickets_then AS (FROM fact_support_interactions WHERE ticket_date <= DATE '2026-04-01'),
signals AS (
    WITH fact_transactions AS (FROM payments_then),
         fact_customer_activity AS (FROM sessions_then),
         fact_support_interactions AS (FROM tickets_then)
    -- The summary counts inactivity to the run date, which is 90 days after the cutoff.
    SELECT customer_id, inactivity_days - 90 AS inactivity_days, failed_payments,
           support_ticket_count, avg_monthly_spend, avg_session_duration
    FROM {risk_summary}
)
SELECT *,
       least(0.35 * inactivity_days + 15 * failed_payments + 10 * support_ticket_count, 100)
           ::DECIMAL(5, 2) AS churn_risk_score,
       NOT EXISTS (FROM fact_customer_activity s
                   WHERE s.customer_id = signals.customer_id
                     AND activity_date - DATE '2026-04-01' BETWEEN 1 AND 90) AS churned
FROM signals
WHERE inactivity_days < 90

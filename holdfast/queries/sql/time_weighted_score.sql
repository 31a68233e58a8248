WITH events AS (
    SELECT customer_id, transaction_date AS day, true AS is_failure
    FROM fact_transactions WHERE payment_status = 'FAILED'
    UNION ALL SELECT customer_id, ticket_date, false FROM fact_support_interactions
),
weighted AS (
    SELECT *, if(day < DATE '2026-06-30', pow(0.5, (DATE '2026-06-30' - day) / 90), 1) AS weight
    FROM events
)
SELECT customer_id, inactivity_days,
       ifnull(sum(weight) FILTER (is_failure), 0) AS weighted_failures,
       ifnull(sum(weight) FILTER (NOT is_failure), 0) AS weighted_tickets,
       least(0.35 * inactivity_days + 15 * weighted_failures + 10 * weighted_tickets, 100)
           AS weighted_score
FROM {risk_summary}
LEFT JOIN weighted USING (customer_id)
GROUP BY customer_id, inactivity_days

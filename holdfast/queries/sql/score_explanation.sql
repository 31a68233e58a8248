SELECT customer_id,
       score::DECIMAL(5, 2) AS churn_risk_score,
       (0.35 * inactivity_days)::DECIMAL(18, 2) AS inactivity_points,
       (15 * failed_payments)::DECIMAL(18, 2) AS payment_points,
       (10 * support_ticket_count)::DECIMAL(18, 2) AS ticket_points,
       (inactivity_points + payment_points + ticket_points - score)::DECIMAL(18, 2)
           AS points_over_cap,
       CASE WHEN payment_points >= greatest(inactivity_points, ticket_points) THEN 'payments'
            WHEN inactivity_points >= ticket_points THEN 'inactivity'
            ELSE 'tickets' END AS main_signal,
       CASE main_signal WHEN 'payments' THEN inactivity_points + ticket_points
                        WHEN 'inactivity' THEN payment_points + ticket_points
                        ELSE payment_points + inactivity_points END >= 50 AS at_risk_without_main
FROM {scored_customers}
WHERE score >= 50

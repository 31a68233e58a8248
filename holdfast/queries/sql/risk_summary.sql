SELECT customer_id,
       CAST(ifnull(date_diff('day', last_activity_date, DATE '2026-06-30'), 999) AS INTEGER)
           AS inactivity_days,
       ifnull(support_ticket_count, 0) AS support_ticket_count,
       ifnull(failed_payments, 0) AS failed_payments,
       ifnull(avg_monthly_spend, 0.00) AS avg_monthly_spend,
       ifnull(avg_session_duration, 0.00) AS avg_session_duration
FROM dim_customers
LEFT JOIN {activity_rollup} USING (customer_id)
LEFT JOIN {payment_rollup} USING (customer_id)
LEFT JOIN {ticket_rollup} USING (customer_id)

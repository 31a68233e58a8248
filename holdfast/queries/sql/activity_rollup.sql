-- Means are taken in whole hundredths, because dividing decimals gives a double here.
SELECT customer_id,
       max(activity_date) AS last_activity_date,
       CAST((200 * sum(session_duration_minutes)
             + sign(sum(session_duration_minutes)) * count(session_duration_minutes))
            // nullif(2 * count(session_duration_minutes), 0) * 0.01
            AS DECIMAL(10, 2)) AS avg_session_duration
FROM fact_customer_activity
WHERE customer_id IS NOT NULL
GROUP BY customer_id

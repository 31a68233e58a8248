SELECT activity_date, feature_used,
       count(*) AS sessions,
       count(DISTINCT customer_id) AS active_customers,
       ifnull(sum(session_duration_minutes), 0)::BIGINT AS total_minutes,
       ifnull(sum(login_count), 0)::BIGINT AS total_logins
FROM fact_customer_activity
WHERE activity_date IS NOT NULL
GROUP BY ALL

WITH alerts AS (
    SELECT customer_id, day, lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS previous
    FROM (SELECT DISTINCT customer_id, activity_date AS day FROM fact_customer_activity) d
    WHERE day + 30 <= DATE '2026-06-30'
      AND NOT EXISTS (FROM fact_customer_activity s
                      WHERE s.customer_id = d.customer_id AND activity_date - day BETWEEN 1 AND 30)
)
SELECT customer_id, day + 30 AS alert_date, day AS last_active_date, count(*) AS sessions_in_run
FROM alerts JOIN fact_customer_activity USING (customer_id)
WHERE activity_date <= day AND (previous IS NULL OR activity_date > previous)
GROUP BY customer_id, day

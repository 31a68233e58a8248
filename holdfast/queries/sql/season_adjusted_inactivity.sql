WITH days AS {history_days},
sessions AS (FROM fact_customer_activity SEMI JOIN days ON day = activity_date),
seasons AS (
    SELECT month(day) AS season,
           count(activity_date) / count(DISTINCT day)
           / nullif((SELECT count(*) FROM sessions) / (SELECT count(*) FROM days), 0) AS weight
    FROM days LEFT JOIN sessions ON day = activity_date
    GROUP BY season
),
latest AS (
    SELECT customer_id, max(activity_date) AS last_activity_date
    FROM dim_customers LEFT JOIN sessions USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, last_activity_date,
       if(last_activity_date IS NULL, 999, count(day))::INTEGER AS inactivity_days,
       if(last_activity_date IS NULL, 999, ifnull(sum(weight), 0)) AS adjusted_inactivity_days
FROM latest
LEFT JOIN days ON day > last_activity_date
LEFT JOIN seasons ON season = month(day)
GROUP BY customer_id, last_activity_date

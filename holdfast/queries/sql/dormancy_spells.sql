WITH gaps AS (
    SELECT customer_id,
           activity_date AS last_active_date,
           lead(activity_date) OVER (PARTITION BY customer_id ORDER BY activity_date)
               AS returned_on,
           (ifnull(returned_on, DATE '2026-06-30') - activity_date)::INTEGER AS idle_days
    FROM (SELECT DISTINCT customer_id, activity_date FROM fact_customer_activity)
    WHERE customer_id IS NOT NULL AND activity_date <= DATE '2026-06-30'
)
SELECT customer_id, last_active_date,
       row_number() OVER (PARTITION BY customer_id ORDER BY last_active_date)::INTEGER AS spell_no,
       returned_on, idle_days
FROM gaps
WHERE idle_days >= 30

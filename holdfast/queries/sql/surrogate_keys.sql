SELECT activity_id,
       (SELECT ifnull(max(activity_sk), 0) FROM fact_customer_activity)
       + row_number() OVER (ORDER BY activity_id) AS activity_sk
FROM (
    SELECT lower(activity_id) AS activity_id FROM raw_customer_activity
    EXCEPT SELECT activity_id FROM fact_customer_activity
)
WHERE activity_id IS NOT NULL

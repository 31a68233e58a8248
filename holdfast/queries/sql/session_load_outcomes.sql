WITH checked AS (
    SELECT *,
           CASE WHEN activity_id IS NULL THEN 'missing_value'
                WHEN NOT activity_id SIMILAR TO {uuid_pattern}
                     OR NOT customer_id SIMILAR TO {uuid_pattern}
                     OR length(feature_used) > 255 THEN 'bad_type'
                WHEN activity_id IN (SELECT activity_id FROM fact_customer_activity)
                    THEN 'already_stored'
           END AS fault
    FROM (
        SELECT * REPLACE (lower(activity_id) AS activity_id, lower(customer_id) AS customer_id)
        FROM raw_customer_activity
    )
)
SELECT * EXCLUDE (fault),
       ifnull(fault, if(row_number() OVER arrival = 1, 'loaded', 'duplicate_key')) AS outcome
FROM checked
WINDOW arrival AS (
    PARTITION BY activity_id, fault
    ORDER BY created_at, customer_id, activity_date, session_duration_minutes, login_count,
             feature_used
)

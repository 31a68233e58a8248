WITH checked AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'missing_value'
                WHEN NOT customer_id SIMILAR TO {uuid_pattern} OR length(full_name) > 255
                     OR length(gender) > 50 OR length(country) > 100 OR length(city) > 100
                     OR length(acquisition_channel) > 100 THEN 'bad_type'
                WHEN age < 18 THEN 'under_age'
                WHEN customer_id IN (SELECT customer_id FROM dim_customers) THEN 'already_stored'
           END AS fault
    FROM (SELECT * REPLACE (lower(customer_id) AS customer_id) FROM raw_customers)
)
SELECT * EXCLUDE (fault),
       ifnull(fault, if(row_number() OVER arrival = 1, 'loaded', 'duplicate_key')) AS outcome,
       if(outcome = 'loaded', 'ACTIVE', NULL) AS customer_status
FROM checked
WINDOW arrival AS (
    PARTITION BY customer_id, fault
    ORDER BY created_at, full_name, gender, age, country, city, signup_date, acquisition_channel
)

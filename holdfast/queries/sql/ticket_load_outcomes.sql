WITH checked AS (
    SELECT *,
           CASE WHEN ticket_id IS NULL OR customer_id IS NULL AND priority_level = 'HIGH'
                    THEN 'missing_value'
                WHEN NOT ticket_id SIMILAR TO {uuid_pattern}
                     OR NOT customer_id SIMILAR TO {uuid_pattern}
                     OR length(issue_category) > 255 OR length(priority_level) > 50
                     OR length(resolution_status) > 50 THEN 'bad_type'
                WHEN ticket_id IN (SELECT ticket_id FROM fact_support_interactions)
                    THEN 'already_stored'
           END AS fault
    FROM (
        SELECT * REPLACE (lower(ticket_id) AS ticket_id, lower(customer_id) AS customer_id)
        FROM raw_support_tickets
    )
)
SELECT * EXCLUDE (fault),
       ifnull(fault, if(row_number() OVER arrival = 1, 'loaded', 'duplicate_key')) AS outcome,
       outcome = 'loaded' AND priority_level IS NOT DISTINCT FROM 'HIGH' AS escalated
FROM checked
WINDOW arrival AS (
    PARTITION BY ticket_id, fault
    ORDER BY created_at, customer_id, ticket_date, issue_category, priority_level,
             resolution_status, resolution_hours
)

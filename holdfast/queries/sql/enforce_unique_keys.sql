WITH batches (table_name, business_id, outcome) AS (
    SELECT unnest(['dim_customers', 'risk_summary']), customer_id, outcome
    FROM {customer_load_outcomes}
    UNION ALL SELECT 'fact_customer_activity', activity_id, outcome FROM {session_load_outcomes}
    UNION ALL SELECT 'fact_support_interactions', ticket_id, outcome FROM {ticket_load_outcomes}
),
ids AS (
    SELECT table_name, count(*) AS offered, bool_or(outcome <> 'loaded') AS clashes
    FROM batches
    WHERE outcome IN ('loaded', 'already_stored', 'duplicate_key')
    GROUP BY table_name, business_id
),
sizes (table_name, given_rows) AS (
    SELECT unnest(['dim_customers', 'risk_summary']), count(*) FROM dim_customers
    UNION ALL SELECT 'fact_customer_activity', count(*) FROM fact_customer_activity
    UNION ALL SELECT 'fact_support_interactions', count(*) FROM fact_support_interactions
)
SELECT table_name, attempt,
       ifnull(sum(offered) FILTER (attempt = 'as_is' OR NOT clashes), 0)::BIGINT AS offered_rows,
       count(*) FILTER (attempt = 'as_is' AND clashes) AS clashing_keys,
       clashing_keys = 0 AS published,
       given_rows + if(published, offered_rows, 0) AS stored_rows
FROM (SELECT *, unnest(['as_is', 'repaired']) AS attempt FROM sizes)
LEFT JOIN ids USING (table_name)
GROUP BY table_name, attempt, given_rows

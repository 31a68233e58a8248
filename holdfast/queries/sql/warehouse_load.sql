WITH outcomes (feed, outcome, stored_before) AS (
    SELECT 'raw_customers', outcome, (SELECT count(*) FROM dim_customers)
    FROM {customer_load_outcomes}
    UNION ALL
    SELECT 'raw_transactions', outcome, (SELECT count(*) FROM fact_transactions)
    FROM {payment_outcomes_after_customers}
    UNION ALL
    SELECT 'raw_customer_activity', outcome, (SELECT count(*) FROM fact_customer_activity)
    FROM {session_load_outcomes}
    UNION ALL
    SELECT 'raw_support_tickets', outcome, (SELECT count(*) FROM fact_support_interactions)
    FROM {ticket_load_outcomes}
)
SELECT DISTINCT feed, outcome,
       count(*) OVER (PARTITION BY feed, outcome) AS row_count,
       stored_before + count(*) FILTER (outcome = 'loaded') OVER (PARTITION BY feed) AS stored_rows
FROM outcomes

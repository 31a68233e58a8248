SELECT ticket_id, customer_id, ticket_date, priority_level, escalated
FROM {ticket_load_outcomes}
WHERE outcome = 'loaded'

SELECT customer_id, count(*) AS support_ticket_count
FROM fact_support_interactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id

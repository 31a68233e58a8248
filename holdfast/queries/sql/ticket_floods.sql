WITH spans AS (
    SELECT d.customer_id,
           d.ticket_date AS peak_end,
           count(*) AS peak_tickets,
           count(*) FILTER (priority_level = 'HIGH') AS high_tickets
    FROM (SELECT DISTINCT customer_id, ticket_date FROM fact_support_interactions) d
    JOIN fact_support_interactions t
      ON t.customer_id = d.customer_id AND d.ticket_date - t.ticket_date BETWEEN 0 AND 59
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *, min(peak_end) OVER (PARTITION BY customer_id) AS first_flood_date
FROM spans
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY peak_tickets DESC, peak_end) = 1

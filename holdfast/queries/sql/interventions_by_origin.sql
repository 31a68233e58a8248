SELECT if(intervention_type = 'SUPPORT ESCALATION', 'event', 'batch') AS origin,
       count(*) AS interventions,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (intervention_status IN ('PENDING', 'OPEN')) AS waiting,
       min(created_at) FILTER (intervention_status IN ('PENDING', 'OPEN')) AS oldest_waiting_at
FROM retention_interventions
GROUP BY origin

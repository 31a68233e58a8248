WITH trials AS (
    SELECT intervention_type,
           intervention_status = 'CLOSED' AS carried_out,
           EXISTS (FROM fact_customer_activity s
                   WHERE s.customer_id = a.customer_id
                     AND activity_date - a.created_at::DATE BETWEEN 1 AND 30) AS came_back
    FROM retention_interventions a
    WHERE intervention_type IS NOT NULL AND created_at < '2026-06-01'
      AND intervention_status IN ('CLOSED', 'DISMISSED')
    QUALIFY row_number() OVER (PARTITION BY customer_id, intervention_type
                               ORDER BY created_at, intervention_id) = 1
)
SELECT intervention_type,
       count(*) FILTER (carried_out) AS treated,
       count(*) FILTER (carried_out AND came_back) AS treated_returned,
       count(*) FILTER (NOT carried_out) AS control,
       count(*) FILTER (NOT carried_out AND came_back) AS control_returned,
       treated_returned / nullif(treated, 0) - control_returned / nullif(control, 0) AS lift,
       lift / nullif(sqrt(avg(came_back::INTEGER) * (1 - avg(came_back::INTEGER))
                          * (1 / nullif(treated, 0) + 1 / nullif(control, 0))), 0) AS z_score
FROM trials
GROUP BY intervention_type

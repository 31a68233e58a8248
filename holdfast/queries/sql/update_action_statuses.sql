WITH winners AS (
    FROM {accepted_status_changes}
    QUALIFY row_number() OVER (PARTITION BY intervention_id
                               ORDER BY changed_at DESC, change_id DESC) = 1
),
updated AS (
    SELECT intervention_id, customer_id, intervention_status AS old_status,
           if(change_id IS NULL, old_status, new_status) AS intervention_status,
           change_id AS last_change_id
    FROM retention_interventions LEFT JOIN winners USING (intervention_id)
)
SELECT *,
       count(*) FILTER (old_status IN ('PENDING', 'OPEN')) OVER own > 0
       AND count(*) FILTER (intervention_status IN ('PENDING', 'OPEN')) OVER own = 0
           AS customer_freed
FROM updated
WINDOW own AS (PARTITION BY customer_id)

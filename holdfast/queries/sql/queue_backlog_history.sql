WITH days AS (SELECT DATE '2026-05-31' + range::INTEGER AS day FROM range(31)),
standing AS (
    SELECT day, action.intervention_id, intervention_priority, created_at::DATE AS created_on,
           if(change_id IS NULL, intervention_status, new_status) AS status
    FROM days
    JOIN retention_interventions action ON ifnull(created_at::DATE <= day, true)
    LEFT JOIN {accepted_status_changes} made
        ON made.intervention_id = action.intervention_id AND changed_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, action.intervention_id
                               ORDER BY changed_at DESC, change_id DESC) = 1
),
compared AS (
    SELECT *, status IN ('PENDING', 'OPEN') AS waits, status IN ('CLOSED', 'DISMISSED') AS done,
           lag(done) OVER (PARTITION BY intervention_id ORDER BY day) AS was_done
    FROM standing
)
SELECT day, intervention_priority,
       count(*) FILTER (waits) AS waiting,
       count(*) FILTER (status = 'IN_PROGRESS') AS in_progress,
       count(*) FILTER (done AND was_done IS NOT TRUE) AS finished,
       (max(day - created_on) FILTER (waits))::INTEGER AS longest_wait_days
FROM compared
WHERE day >= DATE '2026-06-01'
GROUP BY day, intervention_priority

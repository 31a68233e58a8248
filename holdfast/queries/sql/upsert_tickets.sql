WITH taken AS (
    FROM {ticket_load_outcomes} WHERE outcome IN ('loaded', 'already_stored', 'duplicate_key')
),
latest AS (
    FROM taken
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id
        ORDER BY created_at DESC, priority_level DESC, resolution_status DESC, resolution_hours DESC
    ) = 1
),
tickets AS (FROM fact_support_interactions UNION ALL BY NAME FROM taken WHERE outcome = 'loaded')
SELECT t.ticket_id, t.customer_id, t.ticket_date,
       if(l.ticket_id IS NULL, t.priority_level, l.priority_level) AS priority_level,
       if(l.ticket_id IS NULL, t.resolution_status, l.resolution_status) AS resolution_status,
       if(l.ticket_id IS NULL, t.resolution_hours, l.resolution_hours) AS resolution_hours,
       CASE WHEN t.outcome = 'loaded' THEN 'inserted'
            WHEN l.ticket_id IS NOT NULL
                 AND (t.priority_level IS DISTINCT FROM l.priority_level
                      OR t.resolution_status IS DISTINCT FROM l.resolution_status
                      OR t.resolution_hours IS DISTINCT FROM l.resolution_hours) THEN 'updated'
            ELSE 'unchanged' END AS action,
       ifnull(t.escalated, false) AS escalated
FROM tickets t LEFT JOIN latest l ON l.ticket_id = t.ticket_id

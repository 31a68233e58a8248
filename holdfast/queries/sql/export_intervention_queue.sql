SELECT * EXCLUDE (generated_reason),
       row_number() OVER (
           ORDER BY list_position(['CRITICAL', 'HIGH', 'NORMAL'], intervention_priority) NULLS LAST,
                    created_at NULLS LAST, intervention_id
       ) AS row_no
FROM {active_interventions}

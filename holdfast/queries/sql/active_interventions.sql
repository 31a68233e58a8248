SELECT intervention_id, customer_id, intervention_type, intervention_priority, intervention_status,
       generated_reason, created_at
FROM retention_interventions
WHERE intervention_status IN ('PENDING', 'OPEN')

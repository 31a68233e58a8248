FROM intervention_status_changes
SEMI JOIN retention_interventions USING (intervention_id)
WHERE new_status IS NULL OR new_status IN ('PENDING', 'OPEN', 'IN_PROGRESS', 'CLOSED', 'DISMISSED')

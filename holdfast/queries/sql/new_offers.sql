SELECT *, TIMESTAMP '2026-06-30 23:59:59' AS created_at
FROM {due_offers}
ANTI JOIN {active_interventions} USING (customer_id)

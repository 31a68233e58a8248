SELECT 'event' AS origin, * EXCLUDE (support_sk) FROM {support_escalations}
UNION ALL
SELECT 'batch', * FROM {due_offers} ANTI JOIN {support_escalations} USING (customer_id)

SELECT support_sk, customer_id,
       'SUPPORT ESCALATION' AS intervention_type,
       'CRITICAL' AS intervention_priority,
       'OPEN' AS intervention_status,
       strftime(ticket_date, 'High-priority support ticket detected on %Y-%m-%d')
           AS generated_reason
FROM fact_support_interactions
WHERE priority_level = 'HIGH' AND customer_id IS NOT NULL

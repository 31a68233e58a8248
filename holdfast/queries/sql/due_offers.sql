SELECT customer_id,
       offer AS intervention_type,
       if(score < 80, 'HIGH', 'CRITICAL') AS intervention_priority,
       'PENDING' AS intervention_status,
       'Auto-generated by decision intelligence engine' AS generated_reason
FROM {scored_customers}
WHERE score >= 50

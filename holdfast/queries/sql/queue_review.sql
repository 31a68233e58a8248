SELECT intervention_id, customer_id, intervention_type,
       (DATE '2026-06-30' - action.created_at::DATE)::INTEGER AS age_days,
       if(score >= 50, offer, NULL) AS needed_type,
       CASE WHEN score IS NULL THEN 'unknown_customer'
            WHEN score < 50 THEN 'not_at_risk'
            WHEN intervention_type = offer THEN 'still_fits'
            ELSE 'blocks_other_action' END AS finding
FROM {active_interventions} action
LEFT JOIN {scored_customers} USING (customer_id)

SELECT *,
       (SELECT count(*) FROM fact_customer_activity s
        WHERE s.customer_id = a.customer_id AND action_date - activity_date BETWEEN 1 AND 30)
           AS sessions_before,
       (SELECT count(*) FROM fact_customer_activity s
        WHERE s.customer_id = a.customer_id AND activity_date - action_date BETWEEN 1 AND 30)
           AS sessions_after,
       (SELECT min(activity_date) FROM fact_customer_activity s
        WHERE s.customer_id = a.customer_id AND activity_date - action_date BETWEEN 1 AND 30)
           AS first_session_after,
       (SELECT ifnull(sum(amount), 0)::DECIMAL(22, 2) FROM fact_transactions p
        WHERE p.customer_id = a.customer_id AND transaction_date - action_date BETWEEN 1 AND 30
          AND payment_status = 'SUCCESS') AS paid_after,
       action_date + 30 <= DATE '2026-06-30' AS complete
FROM (
    SELECT intervention_id, customer_id, created_at::DATE AS action_date
    FROM retention_interventions
    WHERE created_at IS NOT NULL
) a

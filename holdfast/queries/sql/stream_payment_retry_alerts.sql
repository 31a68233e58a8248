SELECT customer_id,
       count(*) AS failed_payments,
       list(transaction_date ORDER BY transaction_date)[2] AS second_failure_date,
       ifnull(sum(amount), 0)::DECIMAL(22, 2) AS failed_amount
FROM fact_transactions
SEMI JOIN dim_customers USING (customer_id)
ANTI JOIN {active_interventions} USING (customer_id)
WHERE payment_status = 'FAILED'
GROUP BY customer_id
HAVING count(*) >= 2

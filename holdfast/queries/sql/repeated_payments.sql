SELECT transaction_id,
       count(*) AS copies,
       any_value(transaction_sk) FILTER (copy = 1) AS first_sk,
       any_value(customer_id) FILTER (copy = 1) AS customer_id,
       count(DISTINCT (customer_id, transaction_date, amount, payment_status, subscription_type))
           > 1 AS conflicting,
       count(*) FILTER (copy > 1 AND payment_status = 'FAILED') AS extra_failures,
       ifnull(sum(amount) FILTER (copy > 1), 0)::DECIMAL(22, 2) AS extra_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY transaction_sk, transaction_date) AS copy
    FROM fact_transactions
)
GROUP BY transaction_id
HAVING count(*) > 1

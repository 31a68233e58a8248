SELECT *,
       CASE WHEN transaction_id IS NULL OR customer_id IS NULL OR transaction_date IS NULL
                THEN 'missing_value'
            WHEN NOT transaction_id SIMILAR TO {uuid_pattern}
                 OR NOT customer_id SIMILAR TO {uuid_pattern}
                 OR length(payment_status) > 50 OR length(subscription_type) > 100 THEN 'bad_type'
            WHEN year(transaction_date) NOT BETWEEN 2024 AND 2027 THEN 'out_of_calendar'
       END AS fault
FROM (
    SELECT * REPLACE (lower(transaction_id) AS transaction_id, lower(customer_id) AS customer_id)
    FROM raw_transactions
)

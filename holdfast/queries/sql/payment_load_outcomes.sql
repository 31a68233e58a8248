WITH checked AS (
    SELECT * REPLACE (
               CASE WHEN fault IS NOT NULL THEN fault
                    WHEN amount < 0 THEN 'negative_amount'
                    WHEN customer_id NOT IN (SELECT customer_id FROM dim_customers)
                        THEN 'unknown_customer'
                    WHEN transaction_id IN (SELECT transaction_id FROM fact_transactions)
                        THEN 'already_stored'
               END AS fault
           )
    FROM {constrained_payments}
)
SELECT * EXCLUDE (fault),
       ifnull(fault, if(row_number() OVER arrival = 1, 'loaded', 'duplicate_key')) AS outcome,
       if(outcome = 'loaded', date_trunc('month', transaction_date)::DATE, NULL)
           AS transaction_month
FROM checked
WINDOW arrival AS (
    PARTITION BY transaction_id, fault
    ORDER BY created_at, customer_id, transaction_date, amount, payment_status, subscription_type
)

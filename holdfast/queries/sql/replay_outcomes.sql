WITH first_load AS {payment_load_outcomes},
judged_again AS (
    SELECT * EXCLUDE (outcome, transaction_month), outcome AS first_outcome,
           CASE WHEN outcome IN ('missing_value', 'bad_type') THEN outcome
                WHEN transaction_date NOT BETWEEN '2023-12-01' AND '2028-01-31'
                    THEN 'out_of_calendar'
                WHEN amount < 0 THEN 'negative_amount'
                WHEN customer_id NOT IN (SELECT customer_id FROM {loaded_customers})
                    THEN 'unknown_customer'
                WHEN transaction_id IN (
                    SELECT transaction_id FROM fact_transactions
                    UNION SELECT transaction_id FROM first_load WHERE outcome = 'loaded'
                ) THEN 'already_stored'
           END AS fault
    FROM first_load
    WHERE outcome <> 'loaded'
)
SELECT * EXCLUDE (fault),
       ifnull(fault, if(row_number() OVER arrival = 1, 'loaded', 'duplicate_key')) AS outcome,
       if(outcome = 'loaded', date_trunc('month', transaction_date)::DATE, NULL)
           AS transaction_month
FROM judged_again
WINDOW arrival AS (
    PARTITION BY transaction_id, fault
    ORDER BY created_at, customer_id, transaction_date, amount, payment_status, subscription_type
)

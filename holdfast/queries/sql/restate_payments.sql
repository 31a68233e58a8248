WITH corrections AS (
    SELECT lower(transaction_id) AS transaction_id, amount AS new_amount,
           payment_status AS new_status
    FROM raw_transactions
    WHERE amount IS NULL OR amount >= 0
    QUALIFY row_number() OVER (PARTITION BY lower(transaction_id)
                               ORDER BY created_at DESC, amount DESC, payment_status DESC) = 1
)
SELECT transaction_sk, transaction_date, transaction_id, customer_id,
       amount AS old_amount, new_amount, payment_status AS old_status, new_status
FROM fact_transactions JOIN corrections USING (transaction_id)
WHERE amount IS DISTINCT FROM new_amount OR payment_status IS DISTINCT FROM new_status

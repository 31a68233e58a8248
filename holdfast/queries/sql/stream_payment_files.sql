SELECT line_id,
       lower(fields[1]) AS transaction_id,
       lower(fields[2]) AS customer_id,
       TRY_CAST(fields[3] AS DATE) AS transaction_date,
       TRY_CAST(fields[4] AS DECIMAL(12, 2)) AS amount,
       fields[5] AS payment_status,
       fields[6] AS subscription_type,
       received_at AS created_at
FROM {inspected_lines}
WHERE feed = 'raw_transactions' AND fault IS NULL

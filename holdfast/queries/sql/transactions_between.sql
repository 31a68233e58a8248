SELECT *, date_trunc('month', transaction_date)::DATE AS transaction_month
FROM fact_transactions
WHERE transaction_date >= DATE '2026-01-01' AND transaction_date < DATE '2026-04-01'

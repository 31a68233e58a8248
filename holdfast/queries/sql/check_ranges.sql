WITH everything AS (
    FROM {feed_rows}
    UNION ALL BY NAME
    SELECT 'dim_customers' AS table_name, customer_id AS record_id, * FROM dim_customers
    UNION ALL BY NAME
    SELECT 'fact_transactions' AS table_name, transaction_id AS record_id, * FROM fact_transactions
    UNION ALL BY NAME
    SELECT 'fact_customer_activity' AS table_name, activity_id AS record_id, *
    FROM fact_customer_activity
)
SELECT table_name, 'under_age' AS rule, record_id,
       age::DECIMAL(12, 2) AS bad_number, NULL::DATE AS bad_date
FROM everything WHERE age < 18
UNION ALL
SELECT table_name, 'negative_amount', record_id, amount, NULL
FROM everything WHERE amount < 0
UNION ALL
SELECT table_name, 'out_of_calendar', record_id, NULL, transaction_date
FROM everything WHERE year(transaction_date) NOT BETWEEN 2024 AND 2027
UNION ALL
SELECT table_name, 'future_session', record_id, NULL, activity_date
FROM everything WHERE activity_date > DATE '2026-06-30'

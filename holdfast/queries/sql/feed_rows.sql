SELECT 'raw_customers' AS table_name, customer_id AS record_id, * FROM raw_customers
UNION ALL BY NAME
SELECT 'raw_transactions' AS table_name, transaction_id AS record_id, * FROM raw_transactions
UNION ALL BY NAME
SELECT 'raw_customer_activity' AS table_name, activity_id AS record_id, * FROM raw_customer_activity
UNION ALL BY NAME
SELECT 'raw_support_tickets' AS table_name, ticket_id AS record_id, * FROM raw_support_tickets

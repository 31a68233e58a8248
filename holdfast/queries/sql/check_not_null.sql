WITH required (table_name, column_name) AS (
    VALUES ('raw_customers', 'customer_id'),
           ('raw_transactions', 'transaction_id'),
           ('raw_transactions', 'customer_id'),
           ('raw_transactions', 'transaction_date'),
           ('raw_customer_activity', 'activity_id'),
           ('raw_support_tickets', 'ticket_id')
)
SELECT table_name, column_name, record_id, customer_id, created_at
FROM {feed_rows} JOIN required USING (table_name)
WHERE CASE column_name WHEN 'customer_id' THEN customer_id IS NULL
                       WHEN 'transaction_date' THEN transaction_date IS NULL
                       ELSE record_id IS NULL END

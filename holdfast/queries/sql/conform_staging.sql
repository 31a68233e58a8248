WITH staged AS (
    SELECT feed, fields AS f, received_at
    FROM {inspected_lines}
    SEMI JOIN (FROM {staging_ingest} WHERE outcome = 'staged') USING (line_id)
),
raw_customers (customer_id, full_name, gender, age, country, city, signup_date,
               acquisition_channel, created_at) AS (
    SELECT f[1], f[2], f[3], TRY_CAST(f[4] AS INTEGER), f[5], f[6], TRY_CAST(f[7] AS DATE), f[8],
           received_at
    FROM staged WHERE feed = 'raw_customers'
),
raw_transactions (transaction_id, customer_id, transaction_date, amount, payment_status,
                  subscription_type, created_at) AS (
    SELECT f[1], f[2], TRY_CAST(f[3] AS DATE), TRY_CAST(f[4] AS DECIMAL(12, 2)), f[5], f[6],
           received_at
    FROM staged WHERE feed = 'raw_transactions'
),
raw_customer_activity (activity_id, customer_id, activity_date, session_duration_minutes,
                       login_count, feature_used, created_at) AS (
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], received_at
    FROM staged WHERE feed = 'raw_customer_activity'
),
raw_support_tickets (ticket_id, customer_id, ticket_date, issue_category, priority_level,
                     resolution_status, resolution_hours, created_at) AS (
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], received_at
    FROM staged WHERE feed = 'raw_support_tickets'
)
SELECT * FROM {warehouse_load}

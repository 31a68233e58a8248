WITH all_customers AS {loaded_customers}
FROM (WITH dim_customers AS (FROM all_customers) FROM {payment_load_outcomes})

FROM dim_customers
UNION ALL BY NAME
FROM {customer_load_outcomes} WHERE outcome = 'loaded'

FROM {change_effects}
UNION ALL BY NAME
SELECT customer_id AS id, false AS removed, * FROM dim_customers

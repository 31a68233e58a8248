SELECT *
FROM (SELECT unnest([8, 11]) AS step, customer_sk, customer_id FROM dim_customers)
WHERE customer_sk % step = 0

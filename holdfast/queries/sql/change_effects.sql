SELECT DISTINCT customer_id AS id, false AS removed, *
FROM customer_changes
WHERE operation_type IN ('INSERT', 'UPDATE') AND customer_id IS NOT NULL
UNION
SELECT old_customer_id, true, *
FROM customer_changes
WHERE old_customer_id IS NOT NULL
  AND (operation_type = 'DELETE'
       OR operation_type = 'UPDATE' AND old_customer_id IS DISTINCT FROM customer_id)

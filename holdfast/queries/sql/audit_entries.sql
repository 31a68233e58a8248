SELECT DISTINCT change_seq, 'dim_customers' AS table_name, operation_type, changed_by, changed_at,
       if(operation_type = 'DELETE', old_customer_id, customer_id) AS record_reference
FROM customer_changes

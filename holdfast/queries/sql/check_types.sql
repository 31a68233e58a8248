SELECT table_name, column_name,
       if(ends_with(column_name, '_id'), 'uuid', 'length') AS rule,
       record_id,
       length(value)::INTEGER AS value_length
FROM {feed_rows}
UNPIVOT (value FOR column_name IN (
    customer_id, full_name, gender, country, city, acquisition_channel,
    transaction_id, payment_status, subscription_type, activity_id, feature_used,
    ticket_id, issue_category, priority_level, resolution_status
))
WHERE CASE WHEN rule = 'uuid'
               THEN NOT value SIMILAR TO '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'
           WHEN column_name IN ('full_name', 'feature_used', 'issue_category')
               THEN value_length > 255
           WHEN column_name IN ('country', 'city', 'acquisition_channel', 'subscription_type')
               THEN value_length > 100
           ELSE value_length > 50 END

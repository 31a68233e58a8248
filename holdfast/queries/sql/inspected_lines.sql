-- A layout names each field's type, or gives its length limit if it is text.
WITH layouts (feed, header, kinds) AS (
    VALUES ('raw_customers',
            ['customer_id', 'full_name', 'gender', 'age', 'country', 'city', 'signup_date',
             'acquisition_channel'],
            ['id', '255', '50', 'int', '100', '100', 'date', '100']),
           ('raw_transactions',
            ['transaction_id', 'customer_id', 'transaction_date', 'amount', 'payment_status',
             'subscription_type'],
            ['id', 'id', 'date', 'amount', '50', '100']),
           ('raw_customer_activity',
            ['activity_id', 'customer_id', 'activity_date', 'session_duration_minutes',
             'login_count', 'feature_used'],
            ['id', 'id', 'date', 'int', 'int', '255']),
           ('raw_support_tickets',
            ['ticket_id', 'customer_id', 'ticket_date', 'issue_category', 'priority_level',
             'resolution_status', 'resolution_hours'],
            ['id', 'id', 'date', '255', '50', '50', 'int'])
),
split AS (
    SELECT *,
           [nullif(if(token LIKE '"%', replace(token[2:-2], '""', '"'), token), '')
            FOR token IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM feed_lines LEFT JOIN layouts USING (feed)
),
misfits AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(fields) AS value, unnest(kinds) AS kind FROM split)
    WHERE value IS NOT NULL AND NOT CASE kind
        WHEN 'id' THEN lower(value) SIMILAR TO {uuid_pattern}
        WHEN 'int' THEN value SIMILAR TO '[+-]?[0-9]+' AND TRY_CAST(value AS INTEGER) IS NOT NULL
        WHEN 'date' THEN value SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND value >= '0001'
                         AND TRY_CAST(value AS DATE) IS NOT NULL
        WHEN 'amount' THEN value SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
                           AND ifnull(abs(TRY_CAST(value AS DECIMAL(20, 2))) < 1e10, false)
        ELSE length(value) <= TRY_CAST(kind AS INTEGER) END
)
SELECT *,
       CASE WHEN line = '' OR header IS NULL OR fields = header THEN 'skipped'
            WHEN NOT (line || ',') SIMILAR TO '(("([^"]|"")*"|[^",]*),)+'
                 OR len(fields) <> len(header) THEN 'malformed'
            WHEN line_id IN (FROM misfits) THEN 'bad_type'
            WHEN fields[1] IS NULL THEN 'missing_key' END AS fault
FROM split

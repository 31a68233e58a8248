SELECT line_id, feed,
       ifnull(fault, if(line_id = min(line_id) OVER (PARTITION BY feed, fault, lower(fields[1])),
                        'staged', 'duplicate_key')) AS outcome,
       if(outcome = 'staged', lower(fields[1]), NULL) AS record_id,
       if(outcome = 'staged', lower(fields[list_position(header, 'customer_id')]), NULL)
           AS customer_id,
       if(outcome = 'staged', fields[list_position(kinds, 'date')], NULL)::DATE AS record_date
FROM {inspected_lines}

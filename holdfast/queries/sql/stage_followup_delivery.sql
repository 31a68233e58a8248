WITH earlier AS (SELECT feed, record_id, true AS taken FROM {staging_ingest}),
alone AS (WITH feed_lines AS (FROM followup_lines) FROM {staging_ingest})
SELECT line_id, feed,
       if(taken, 'duplicate_key', outcome) AS outcome,
       if(taken, NULL, record_id) AS record_id,
       if(taken, NULL, customer_id) AS customer_id,
       if(taken, NULL, record_date) AS record_date
FROM alone LEFT JOIN earlier USING (feed, record_id)

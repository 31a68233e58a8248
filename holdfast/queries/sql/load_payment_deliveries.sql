SELECT created_at,
       count(*) AS row_count,
       count(fault) AS bad_rows,
       bad_rows = 0 AS loaded,
       if(loaded, row_count, 0) AS appended_rows,
       if(loaded, ifnull(sum(amount), 0), 0)::DECIMAL(22, 2) AS appended_amount
FROM {constrained_payments}
GROUP BY created_at

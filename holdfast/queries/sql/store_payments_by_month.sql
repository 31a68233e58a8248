WITH calendar AS (
    SELECT unnest(range(DATE '2024-01-01', DATE '2028-01-01', INTERVAL 1 MONTH))::DATE
               AS month_start
)
SELECT strftime(month_start, '%Y_%m') AS month_label,
       month_start,
       last_day(month_start) + 1 AS month_end,
       count(transaction_sk) AS payment_count,
       ifnull(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM calendar
LEFT JOIN fact_transactions ON transaction_date BETWEEN month_start AND last_day(month_start)
GROUP BY month_start

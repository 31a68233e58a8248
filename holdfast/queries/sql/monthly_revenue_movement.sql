WITH compared AS (
    SELECT month_start AS revenue_month, customer_id,
           ifnull(sum(amount) FILTER (transaction_date >= month_start), 0) AS now,
           ifnull(sum(amount) FILTER (transaction_date < month_start), 0) AS before
    FROM {history_months}
    LEFT JOIN (FROM fact_transactions WHERE payment_status = 'SUCCESS' AND amount > 0)
           ON date_diff('month', transaction_date, month_start) IN (0, 1)
    GROUP BY ALL
)
SELECT revenue_month,
       sum(now)::DECIMAL(22, 2) AS revenue,
       sum(before)::DECIMAL(22, 2) AS previous_revenue,
       sum(if(before = 0, now, 0))::DECIMAL(22, 2) AS started,
       sum(if(before > 0, greatest(now - before, 0), 0))::DECIMAL(22, 2) AS expanded,
       sum(if(now > 0, greatest(before - now, 0), 0))::DECIMAL(22, 2) AS contracted,
       sum(if(now = 0, before, 0))::DECIMAL(22, 2) AS lost,
       count(*) FILTER (now = 0 AND before > 0) AS lost_customers
FROM compared
GROUP BY revenue_month

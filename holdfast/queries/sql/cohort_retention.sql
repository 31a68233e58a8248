WITH member_months AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
           month_start AS activity_month,
           EXISTS (FROM fact_customer_activity s
                   WHERE s.customer_id = c.customer_id
                     AND date_trunc('month', activity_date) = month_start) AS active,
           EXISTS (FROM fact_transactions p
                   WHERE p.customer_id = c.customer_id AND payment_status = 'SUCCESS'
                     AND date_trunc('month', transaction_date) = month_start) AS paying
    FROM dim_customers c
    JOIN {history_months} ON month_start >= date_trunc('month', signup_date)
)
SELECT cohort_month, activity_month,
       date_diff('month', cohort_month, activity_month)::INTEGER AS months_since,
       count(*) AS cohort_size,
       count(*) FILTER (active) AS active_customers,
       count(*) FILTER (paying) AS paying_customers,
       active_customers / cohort_size AS retention
FROM member_months
GROUP BY cohort_month, activity_month

-- Scoring 31 days later is scoring sessions that lie 31 days further back.
WITH earlier_sessions AS (
    SELECT * REPLACE (activity_date - 31 AS activity_date) FROM fact_customer_activity
),
a_month_later AS (WITH fact_customer_activity AS (FROM earlier_sessions) FROM {executive_dashboard})
SELECT 1 AS reading, * FROM {executive_dashboard}
UNION ALL
SELECT unnest([2, 3]), * FROM a_month_later

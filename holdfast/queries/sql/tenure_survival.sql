WITH lives AS (
    SELECT acquisition_channel,
           greatest(signup_date, max(activity_date) FILTER (activity_date <= DATE '2026-06-30'))
               AS last_seen,
           DATE '2026-06-30' - last_seen >= 90 AS gone,
           ((if(gone, last_seen, DATE '2026-06-30') - signup_date) // 30)::INTEGER AS tenure_period
    FROM dim_customers LEFT JOIN fact_customer_activity USING (customer_id)
    WHERE signup_date <= DATE '2026-06-30'
    GROUP BY customer_id, acquisition_channel, signup_date
),
periods AS (
    SELECT p.acquisition_channel, p.tenure_period,
           count(*) AS exposed,
           count(*) FILTER (gone AND lives.tenure_period = p.tenure_period) AS churned
    FROM (SELECT DISTINCT acquisition_channel, tenure_period FROM lives) p
    JOIN lives ON lives.acquisition_channel IS NOT DISTINCT FROM p.acquisition_channel
              AND lives.tenure_period >= p.tenure_period
    GROUP BY ALL
)
SELECT *,
       product(1 - churned / exposed) OVER (PARTITION BY acquisition_channel ORDER BY tenure_period)
           AS survival
FROM periods

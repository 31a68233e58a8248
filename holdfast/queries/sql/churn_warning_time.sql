WITH history AS {score_history},
leavers AS (
    FROM {risk_summary} JOIN {activity_rollup} USING (customer_id)
    WHERE DATE '2026-06-30' - last_activity_date >= 90
),
warned AS (
    SELECT avg_monthly_spend,
           list(risk_level ORDER BY snapshot_date DESC)
               FILTER (snapshot_date <= last_activity_date) AS bands_backwards
    FROM leavers LEFT JOIN history USING (customer_id)
    GROUP BY customer_id, avg_monthly_spend
)
SELECT if(bands_backwards IS NULL, NULL,
          list_position(bands_backwards || ['LOW RISK'], 'LOW RISK') - 1)::INTEGER
           AS months_of_warning,
       count(*) AS customers,
       sum(avg_monthly_spend)::DECIMAL(22, 2) AS lost_spend
FROM warned
GROUP BY ALL

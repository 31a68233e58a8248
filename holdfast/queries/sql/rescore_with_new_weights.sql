WITH rescored AS (
    SELECT *,
           unnest(['inactivity', 'payments', 'tickets']) AS scenario,
           unnest([0.50, 0.35, 0.35]) * inactivity_days + unnest([15, 25, 15]) * failed_payments
           + unnest([10, 10, 5]) * support_ticket_count AS points
    FROM {scored_customers}
)
SELECT scenario,
       risk_level AS current_level,
       if(points < 50, 'LOW RISK', if(points < 80, 'MEDIUM RISK', 'HIGH RISK')) AS new_level,
       count(*) AS customers,
       sum(avg_monthly_spend)::DECIMAL(22, 2) AS monthly_exposure
FROM rescored
GROUP BY ALL

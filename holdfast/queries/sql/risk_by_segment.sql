SELECT grouping(country, acquisition_channel, tenure_years)::INTEGER AS rolled_up,
       country, acquisition_channel, tenure_years,
       count(*) AS customers,
       count(*) FILTER (risk_level = 'HIGH RISK') AS high_risk_customers,
       count(*) FILTER (risk_level = 'MEDIUM RISK') AS medium_risk_customers,
       sum(avg_monthly_spend)::DECIMAL(22, 2) AS monthly_exposure,
       sum(loss)::DECIMAL(22, 2) AS expected_monthly_loss
FROM (
    SELECT *, if(signup_date <= DATE '2026-06-30', (DATE '2026-06-30' - signup_date) // 365, NULL)
                  ::INTEGER AS tenure_years
    FROM {scored_customers}
)
GROUP BY CUBE (country, acquisition_channel, tenure_years)
HAVING count(*) > 0

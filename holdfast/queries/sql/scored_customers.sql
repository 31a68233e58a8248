SELECT *,
       least(0.35 * inactivity_days + 15 * failed_payments + 10 * support_ticket_count, 100)
           ::DECIMAL(12, 2) AS score,
       if(score < 50, 'LOW RISK', if(score < 80, 'MEDIUM RISK', 'HIGH RISK')) AS risk_level,
       round(score * 0.01, 2) AS probability,
       round(avg_monthly_spend::DECIMAL(22, 2) * score * 0.01, 2) AS loss,
       coalesce(if(failed_payments > 1, 'PAYMENT RETRY CAMPAIGN', NULL),
                if(inactivity_days > 29, 'CUSTOMER RE-ENGAGEMENT', NULL),
                if(support_ticket_count > 4, 'PRIORITY SUPPORT ESCALATION', NULL),
                'LOYALTY RETENTION OFFER') AS offer
FROM {risk_summary}
JOIN dim_customers USING (customer_id)

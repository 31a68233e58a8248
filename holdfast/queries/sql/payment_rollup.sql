-- Means are taken in whole cents, because dividing decimals gives a double here.
SELECT customer_id,
       count(*) FILTER (payment_status = 'FAILED') AS failed_payments,
       CAST((CAST(200 * sum(amount) AS HUGEINT) + sign(sum(amount)) * count(amount))
            // nullif(2 * count(amount), 0) * 0.01 AS DECIMAL(12, 2)) AS avg_monthly_spend
FROM fact_transactions
GROUP BY customer_id

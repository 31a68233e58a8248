-- Failures with the same number of earlier successes form one run, and the next success ends it.
WITH attempts AS (
    SELECT *,
           payment_status = 'FAILED' AS failed,
           count(*) FILTER (payment_status = 'SUCCESS') OVER (
               PARTITION BY customer_id ORDER BY transaction_date, transaction_sk
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier_successes
    FROM fact_transactions
    WHERE payment_status IN ('FAILED', 'SUCCESS')
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY earlier_successes) AS streak_no,
       min(transaction_date) FILTER (failed) AS first_failure_date,
       max(transaction_date) FILTER (failed) AS last_failure_date,
       count(*) FILTER (failed) AS failures,
       ifnull(sum(amount) FILTER (failed), 0)::DECIMAL(22, 2) AS failed_amount,
       min(transaction_date) FILTER (NOT failed) AS recovered_on
FROM attempts
GROUP BY customer_id, earlier_successes
HAVING bool_or(failed)

WITH remaining AS {stream_customer_changes},
walked AS (
    WITH dim_customers AS (SELECT DISTINCT old_customer_id AS customer_id FROM customer_changes)
    FROM {follow_customer_ids}
),
facts AS (
    SELECT * REPLACE (ifnull(final_customer_id, customer_id) AS customer_id),
           customer_id AS stored_id
    FROM (
        FROM fact_transactions
        UNION ALL BY NAME FROM fact_customer_activity
        UNION ALL BY NAME FROM fact_support_interactions
    )
    LEFT JOIN walked USING (customer_id)
    WHERE deleted IS NOT TRUE
),
unlinked AS (WITH dim_customers AS (FROM remaining) FROM {scored_customers}),
linked AS (
    WITH dim_customers AS (FROM remaining),
         fact_transactions AS (FROM facts WHERE transaction_sk IS NOT NULL),
         fact_customer_activity AS (FROM facts WHERE activity_sk IS NOT NULL),
         fact_support_interactions AS (FROM facts WHERE support_sk IS NOT NULL)
    FROM {scored_customers}
)
SELECT customer_id,
       (SELECT count(DISTINCT stored_id) FROM facts
        WHERE facts.customer_id = linked.customer_id AND stored_id <> facts.customer_id)
           AS former_ids,
       linked.score AS churn_risk_score,
       linked.risk_level,
       unlinked.score AS unlinked_score
FROM linked JOIN unlinked USING (customer_id)

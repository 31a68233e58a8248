SELECT min(check_id) FILTER (NOT passed) AS first_failed_check,
       bool_and(passed) AS published,
       if(bool_and(passed), (SELECT count(*) FROM dim_customers), 0) AS feature_rows,
       if(bool_and(passed), (SELECT count(*) FROM {due_offers}), 0) AS at_risk_customers,
       if(bool_and(passed), (SELECT count(*) FROM {new_offers}), 0) AS new_actions
FROM {quality_findings}

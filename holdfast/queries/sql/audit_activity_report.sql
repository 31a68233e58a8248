SELECT date_trunc('month', changed_at)::DATE AS change_month, changed_by, operation_type,
       count(*) AS entries,
       count(DISTINCT record_reference) AS customers,
       min(changed_at) AS first_change_at,
       max(changed_at) AS last_change_at
FROM (FROM audit_log UNION ALL BY NAME FROM {audit_entries})
GROUP BY ALL

SELECT customer_id, full_name, gender, age, country, city, signup_date, acquisition_channel,
       customer_status, change_seq AS last_change_seq
FROM {customer_events}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC NULLS LAST) = 1 AND NOT removed

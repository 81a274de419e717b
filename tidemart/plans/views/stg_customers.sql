SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       email, signup_date, country, TIMESTAMP '{run_ts}' AS processed_at
FROM raw_customers WHERE customer_id IS NOT NULL

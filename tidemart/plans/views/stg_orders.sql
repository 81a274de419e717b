SELECT order_id, customer_id, order_date, CAST(amount AS DOUBLE) AS amount, status,
       coalesce(status = 'completed', false) AS is_completed,
       coalesce(status = 'cancelled', false) AS is_cancelled,
       TIMESTAMP '{run_ts}' AS processed_at
FROM raw_orders WHERE order_id IS NOT NULL

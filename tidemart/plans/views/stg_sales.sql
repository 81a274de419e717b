SELECT sale_id, store_id, product_id, CAST(sale_datetime AS TIMESTAMP_NTZ) AS sale_timestamp,
       CAST(sale_datetime AS DATE) AS sale_date, CAST(hour(sale_datetime) AS BIGINT) AS sale_hour,
       CASE WHEN hour(sale_datetime) BETWEEN 6 AND 10 THEN 'Morning'
            WHEN hour(sale_datetime) BETWEEN 11 AND 14 THEN 'Lunch'
            WHEN hour(sale_datetime) BETWEEN 15 AND 17 THEN 'Afternoon' ELSE 'Evening' END AS time_period,
       quantity, CAST(unit_price AS DOUBLE) AS unit_price, CAST(total_amount AS DOUBLE) AS total_amount,
       payment_method, TIMESTAMP '{run_ts}' AS processed_at
FROM raw_sales WHERE sale_id IS NOT NULL AND total_amount > 0

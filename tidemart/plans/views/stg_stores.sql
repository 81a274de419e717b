SELECT store_id, store_name, city, state, CAST(opened_date AS DATE) AS opened_date,
       CAST((year(DATE '{as_of}') - year(opened_date)) * 12 + (month(DATE '{as_of}') - month(opened_date)) AS BIGINT)
           AS months_open,
       store_size_sqft, CAST(monthly_rent AS DOUBLE) AS monthly_rent,
       CAST(round(try_divide(CAST(monthly_rent AS DECIMAL(30,10)), CAST(store_size_sqft AS DECIMAL(20,0))), 2) AS DOUBLE)
           AS rent_per_sqft,
       CASE WHEN store_size_sqft >= 1400 THEN 'Large' WHEN store_size_sqft >= 1100 THEN 'Medium' ELSE 'Small' END
           AS store_size_category,
       TIMESTAMP '{run_ts}' AS processed_at
FROM raw_stores WHERE store_id IS NOT NULL

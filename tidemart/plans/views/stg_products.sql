SELECT product_id, product_name, category, CAST(cost_price AS DOUBLE) AS cost_price,
       CAST(selling_price AS DOUBLE) AS selling_price,
       CAST(selling_price - cost_price AS DOUBLE) AS profit_per_unit,
       CAST(round(try_divide(CAST((selling_price - cost_price) * 100 AS DECIMAL(30,10)), selling_price), 2) AS DOUBLE)
           AS profit_margin_pct,
       CASE WHEN selling_price >= 6 THEN 'Premium' WHEN selling_price >= 4 THEN 'Standard' ELSE 'Budget' END AS price_tier,
       TIMESTAMP '{run_ts}' AS processed_at
FROM raw_products WHERE product_id IS NOT NULL

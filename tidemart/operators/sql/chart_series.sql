SELECT 'status' AS y_column, CAST(order_id AS VARCHAR) AS label,
       coalesce(TRY_CAST(nullif(regexp_extract(status, '^([+-]?[0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE), 0) AS value
FROM raw_orders
UNION ALL
SELECT 'amount', CAST(order_id AS VARCHAR),
       coalesce(TRY_CAST(nullif(regexp_extract(CAST(amount AS VARCHAR), '^([+-]?[0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE), 0)
FROM raw_orders

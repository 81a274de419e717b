SELECT *, failures = 0 AS passed FROM (
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_transactions' AS table_name, 'transaction_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_merchants' AS table_name, 'merchant_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_merchants WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_fraud_flags' AS table_name, 'flag_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_fraud_flags WHERE flag_id IS NOT NULL GROUP BY flag_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_sales' AS table_name, 'sale_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_stores' AS table_name, 'store_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_meter_readings' AS table_name, 'reading_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_meter_readings WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_households' AS table_name, 'household_id' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_households WHERE household_id IS NOT NULL GROUP BY household_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_rate_plans' AS table_name, 'rate_plan' AS column_name, 'unique' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw_rate_plans WHERE rate_plan IS NOT NULL GROUP BY rate_plan HAVING count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_customers', 'customer_id', 'not_null', CAST((SELECT count(*) FROM raw_customers WHERE customer_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_orders', 'order_id', 'not_null', CAST((SELECT count(*) FROM raw_orders WHERE order_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_transactions', 'transaction_id', 'not_null', CAST((SELECT count(*) FROM raw_transactions WHERE transaction_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_transactions', 'amount', 'not_null', CAST((SELECT count(*) FROM raw_transactions WHERE amount IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_merchants', 'merchant_id', 'not_null', CAST((SELECT count(*) FROM raw_merchants WHERE merchant_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_fraud_flags', 'flag_id', 'not_null', CAST((SELECT count(*) FROM raw_fraud_flags WHERE flag_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_sales', 'sale_id', 'not_null', CAST((SELECT count(*) FROM raw_sales WHERE sale_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_sales', 'total_amount', 'not_null', CAST((SELECT count(*) FROM raw_sales WHERE total_amount IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_products', 'product_id', 'not_null', CAST((SELECT count(*) FROM raw_products WHERE product_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_stores', 'store_id', 'not_null', CAST((SELECT count(*) FROM raw_stores WHERE store_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_meter_readings', 'reading_id', 'not_null', CAST((SELECT count(*) FROM raw_meter_readings WHERE reading_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_meter_readings', 'kwh_consumed', 'not_null', CAST((SELECT count(*) FROM raw_meter_readings WHERE kwh_consumed IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_households', 'household_id', 'not_null', CAST((SELECT count(*) FROM raw_households WHERE household_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'raw_rate_plans', 'rate_plan', 'not_null', CAST((SELECT count(*) FROM raw_rate_plans WHERE rate_plan IS NULL) AS BIGINT)
)

SELECT 'raw_orders' AS child_table, 'customer_id' AS child_column, CAST(customer_id AS VARCHAR) AS orphan_value,
       count(*) AS orphan_rows
FROM raw_orders c WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers p WHERE p.customer_id = c.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'raw_sales', 'store_id', CAST(store_id AS VARCHAR), count(*) FROM raw_sales c WHERE store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_stores p WHERE p.store_id = c.store_id) GROUP BY store_id
UNION ALL
SELECT 'raw_sales', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM raw_sales c WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = c.product_id) GROUP BY product_id
UNION ALL
SELECT 'raw_transactions', 'merchant_id', merchant_id, count(*) FROM raw_transactions c WHERE merchant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_merchants p WHERE p.merchant_id = c.merchant_id) GROUP BY merchant_id
UNION ALL
SELECT 'raw_fraud_flags', 'transaction_id', transaction_id, count(*) FROM raw_fraud_flags c
WHERE transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_transactions p WHERE p.transaction_id = c.transaction_id) GROUP BY transaction_id
UNION ALL
SELECT 'raw_meter_readings', 'household_id', household_id, count(*) FROM raw_meter_readings c
WHERE household_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_households p WHERE p.household_id = c.household_id) GROUP BY household_id
UNION ALL
SELECT 'raw_households', 'rate_plan', rate_plan, count(*) FROM raw_households c WHERE rate_plan IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_rate_plans p WHERE p.rate_plan = c.rate_plan) GROUP BY rate_plan

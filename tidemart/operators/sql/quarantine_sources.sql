WITH verdicts (table_name, rows_read, distinct_rows, failed) AS (
    SELECT 'raw_customers', (SELECT count(*) FROM raw_customers), count(*), count_if(failed)
    FROM (SELECT customer_id IS NULL OR (customer_id IS NOT NULL AND count(*) OVER (PARTITION BY customer_id) > 1) OR (email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_customers))
    UNION ALL
    SELECT 'raw_orders', (SELECT count(*) FROM raw_orders), count(*), count_if(failed)
    FROM (SELECT order_id IS NULL OR (order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_orders))
    UNION ALL
    SELECT 'raw_transactions', (SELECT count(*) FROM raw_transactions), count(*), count_if(failed)
    FROM (SELECT transaction_id IS NULL OR amount IS NULL OR (transaction_id IS NOT NULL AND count(*) OVER (PARTITION BY transaction_id) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_transactions))
    UNION ALL
    SELECT 'raw_merchants', (SELECT count(*) FROM raw_merchants), count(*), count_if(failed)
    FROM (SELECT merchant_id IS NULL OR (merchant_id IS NOT NULL AND count(*) OVER (PARTITION BY merchant_id) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_merchants))
    UNION ALL
    SELECT 'raw_fraud_flags', (SELECT count(*) FROM raw_fraud_flags), count(*), count_if(failed)
    FROM (SELECT flag_id IS NULL OR (flag_id IS NOT NULL AND count(*) OVER (PARTITION BY flag_id) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_fraud_flags))
    UNION ALL
    SELECT 'raw_sales', (SELECT count(*) FROM raw_sales), count(*), count_if(failed)
    FROM (SELECT sale_id IS NULL OR total_amount IS NULL OR (sale_id IS NOT NULL AND count(*) OVER (PARTITION BY sale_id) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_sales))
    UNION ALL
    SELECT 'raw_products', (SELECT count(*) FROM raw_products), count(*), count_if(failed)
    FROM (SELECT product_id IS NULL OR (product_id IS NOT NULL AND count(*) OVER (PARTITION BY product_id) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_products))
    UNION ALL
    SELECT 'raw_stores', (SELECT count(*) FROM raw_stores), count(*), count_if(failed)
    FROM (SELECT store_id IS NULL OR (store_id IS NOT NULL AND count(*) OVER (PARTITION BY store_id) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_stores))
    UNION ALL
    SELECT 'raw_meter_readings', (SELECT count(*) FROM raw_meter_readings), count(*), count_if(failed)
    FROM (SELECT reading_id IS NULL OR kwh_consumed IS NULL OR (reading_id IS NOT NULL AND count(*) OVER (PARTITION BY reading_id) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_meter_readings))
    UNION ALL
    SELECT 'raw_households', (SELECT count(*) FROM raw_households), count(*), count_if(failed)
    FROM (SELECT household_id IS NULL OR (household_id IS NOT NULL AND count(*) OVER (PARTITION BY household_id) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_households))
    UNION ALL
    SELECT 'raw_rate_plans', (SELECT count(*) FROM raw_rate_plans), count(*), count_if(failed)
    FROM (SELECT rate_plan IS NULL OR (rate_plan IS NOT NULL AND count(*) OVER (PARTITION BY rate_plan) > 1) AS failed
          FROM (SELECT DISTINCT * FROM raw_rate_plans))
)
SELECT table_name, rows_read, rows_read - distinct_rows AS repeats_removed, failed AS rows_quarantined,
       distinct_rows - failed AS rows_clean
FROM verdicts

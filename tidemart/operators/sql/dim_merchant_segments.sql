WITH t AS (
  SELECT merchant_id, customer_id, CAST(transaction_date AS DATE) AS transaction_date, amount AS gross,
         processing_fee AS fee, coalesce(status = 'completed', false) AS ok
  FROM raw_transactions WHERE amount > 0),
m AS (
  SELECT merchant_id, merchant_name, industry, tier,
         CAST(date_diff('day', signup_date, DATE '2025-01-01') AS BIGINT) AS tenure_days,
         CASE WHEN tier = 'enterprise' THEN 'High Value' WHEN tier = 'premium' THEN 'Medium Value'
              ELSE 'Standard Value' END AS value_segment
  FROM raw_merchants WHERE status IS NOT NULL AND status = 'active'),
g AS (
  SELECT m.merchant_id, m.merchant_name, m.industry, m.tier, m.tenure_days, m.value_segment,
         count(*) AS n, count(CASE WHEN ok THEN 1 END) AS n_ok,
         coalesce(sum(CASE WHEN ok THEN gross END), 0) AS gmv,
         coalesce(sum(CASE WHEN ok THEN fee END), 0) AS fees,
         avg(CASE WHEN ok THEN CAST(gross AS DOUBLE) END) AS avg_gross,
         min(transaction_date) AS first_d, max(transaction_date) AS last_d,
         count(DISTINCT customer_id) AS n_cust
  FROM t JOIN m ON t.merchant_id = m.merchant_id
  GROUP BY 1, 2, 3, 4, 5, 6)
SELECT merchant_id, merchant_name, industry, tier, tenure_days, value_segment,
       CAST(n AS BIGINT) AS total_transaction_count, CAST(n_ok AS BIGINT) AS successful_transaction_count,
       CAST(gmv AS DOUBLE) AS total_gmv, CAST(fees AS DOUBLE) AS total_revenue_generated,
       avg_gross AS avg_transaction_size, first_d AS first_transaction_date, last_d AS last_transaction_date,
       CAST(n_cust AS BIGINT) AS unique_customer_count,
       CAST(round(CAST(n_ok * 100.0 / n AS DECIMAL(38,12)), 2) AS DOUBLE) AS success_rate_pct,
       CAST(date_diff('day', first_d, last_d) + 1 AS BIGINT) AS days_with_activity,
       CASE WHEN fees >= 500 THEN 'High Volume' WHEN fees >= 100 THEN 'Medium Volume' ELSE 'Low Volume' END
           AS volume_category,
       CASE WHEN n_cust >= 10 THEN 'Large Customer Base' WHEN n_cust >= 5 THEN 'Medium Customer Base'
            ELSE 'Small Customer Base' END AS customer_base_size,
       (fees >= 300 AND n_ok * 1.0 / n >= 0.90) AS is_key_account,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculated_at
FROM g

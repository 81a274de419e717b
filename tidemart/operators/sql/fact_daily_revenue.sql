WITH t AS (
  SELECT merchant_id, CAST(transaction_date AS DATE) AS transaction_date, amount AS gross, processing_fee AS fee,
         amount - processing_fee AS net, payment_method,
         coalesce(status = 'completed', false) AS ok, coalesce(status = 'failed', false) AS failed
  FROM raw_transactions WHERE amount > 0),
m AS (
  SELECT merchant_id, merchant_name, industry, tier,
         CASE WHEN tier = 'enterprise' THEN 'High Value' WHEN tier = 'premium' THEN 'Medium Value'
              ELSE 'Standard Value' END AS value_segment
  FROM raw_merchants WHERE status IS NOT NULL),
g AS (
  SELECT t.transaction_date, t.merchant_id, m.merchant_name, m.industry, m.tier, m.value_segment,
         count(*) AS n, count(CASE WHEN ok THEN 1 END) AS n_ok, count(CASE WHEN failed THEN 1 END) AS n_failed,
         coalesce(sum(CASE WHEN ok THEN gross END), 0) AS gmv,
         coalesce(sum(CASE WHEN ok THEN fee END), 0) AS fees,
         coalesce(sum(CASE WHEN ok THEN net END), 0) AS net,
         avg(CASE WHEN ok THEN CAST(gross AS DOUBLE) END) AS avg_gross,
         count(CASE WHEN ok AND payment_method = 'credit_card' THEN 1 END) AS cc,
         count(CASE WHEN ok AND payment_method = 'debit_card' THEN 1 END) AS dc,
         count(CASE WHEN ok AND payment_method = 'paypal' THEN 1 END) AS pp,
         count(CASE WHEN ok AND payment_method = 'bank_transfer' THEN 1 END) AS bt
  FROM t LEFT JOIN m ON t.merchant_id = m.merchant_id
  GROUP BY 1, 2, 3, 4, 5, 6)
SELECT transaction_date, merchant_id, merchant_name, industry, tier, value_segment,
       CAST(n AS BIGINT) AS total_transactions, CAST(n_ok AS BIGINT) AS successful_transactions,
       CAST(n_failed AS BIGINT) AS failed_transactions,
       CAST(gmv AS DOUBLE) AS daily_gmv, CAST(fees AS DOUBLE) AS daily_revenue, CAST(net AS DOUBLE) AS daily_net_to_merchant,
       avg_gross AS avg_transaction_value,
       CAST(cc AS BIGINT) AS credit_card_count, CAST(dc AS BIGINT) AS debit_card_count,
       CAST(pp AS BIGINT) AS paypal_count, CAST(bt AS BIGINT) AS bank_transfer_count,
       CAST(round(CAST(n_ok * 100.0 / n AS DECIMAL(38,12)), 2) AS DOUBLE) AS success_rate_pct,
       CAST(round(CAST(fees / nullif(n_ok, 0) AS DECIMAL(38,12)), 2) AS DOUBLE) AS revenue_per_transaction,
       fees >= 1000 AS is_high_value_day,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculated_at
FROM g

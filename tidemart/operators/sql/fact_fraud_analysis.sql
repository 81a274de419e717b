WITH t AS (
  SELECT transaction_id, CAST(transaction_date AS DATE) AS transaction_date, merchant_id, customer_id,
         CAST(amount AS DOUBLE) AS gross_amount, payment_method, status, country_code,
         coalesce(status = 'failed', false) AS is_failed
  FROM raw_transactions WHERE amount > 0)
SELECT t.transaction_id, t.transaction_date, t.merchant_id, t.customer_id, t.gross_amount, t.payment_method,
       t.status, t.country_code, f.flag_id IS NOT NULL AS has_fraud_flag, f.flag_type, f.severity, f.reviewed, f.notes,
       CAST(CASE WHEN f.severity = 'high' THEN 3 WHEN f.severity = 'medium' THEN 2 WHEN f.severity = 'low' THEN 1
            ELSE 0 END AS BIGINT) AS risk_score,
       coalesce(f.flag_id IS NOT NULL AND f.reviewed = false, false) AS needs_review,
       CASE WHEN f.flag_type IN ('velocity_check', 'multiple_attempts') THEN 'Behavioral'
            WHEN f.flag_type IN ('geo_anomaly', 'unusual_amount') THEN 'Pattern Anomaly'
            WHEN f.flag_type = 'payment_decline' THEN 'Payment Issue' ELSE 'Other' END AS risk_category,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS analyzed_at
FROM t LEFT JOIN raw_fraud_flags f ON t.transaction_id = f.transaction_id
WHERE t.is_failed OR f.flag_id IS NOT NULL

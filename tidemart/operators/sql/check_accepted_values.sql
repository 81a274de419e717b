SELECT 'raw_orders' AS table_name, 'status' AS column_name, status AS bad_value, count(*) AS bad_rows
FROM raw_orders WHERE status NOT IN ('completed', 'cancelled') GROUP BY status
UNION ALL
SELECT 'raw_transactions', 'status', status, count(*) FROM raw_transactions
WHERE status NOT IN ('completed', 'failed', 'pending') GROUP BY status
UNION ALL
SELECT 'raw_transactions', 'payment_method', payment_method, count(*) FROM raw_transactions
WHERE payment_method NOT IN ('credit_card', 'debit_card', 'paypal', 'bank_transfer') GROUP BY payment_method
UNION ALL
SELECT 'raw_merchants', 'tier', tier, count(*) FROM raw_merchants
WHERE tier NOT IN ('standard', 'premium', 'enterprise') GROUP BY tier
UNION ALL
SELECT 'raw_fraud_flags', 'flag_type', flag_type, count(*) FROM raw_fraud_flags
WHERE flag_type NOT IN ('unusual_amount', 'payment_decline', 'multiple_attempts', 'geo_anomaly', 'velocity_check')
GROUP BY flag_type
UNION ALL
SELECT 'raw_fraud_flags', 'severity', severity, count(*) FROM raw_fraud_flags
WHERE severity NOT IN ('low', 'medium', 'high') GROUP BY severity
UNION ALL
SELECT 'raw_sales', 'payment_method', payment_method, count(*) FROM raw_sales
WHERE payment_method NOT IN ('credit_card', 'debit_card', 'cash') GROUP BY payment_method

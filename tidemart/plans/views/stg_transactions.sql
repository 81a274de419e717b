SELECT transaction_id, merchant_id, customer_id, CAST(transaction_date AS TIMESTAMP_NTZ) AS transaction_timestamp,
       CAST(transaction_date AS DATE) AS transaction_date,
       CAST(amount AS DOUBLE) AS gross_amount, CAST(processing_fee AS DOUBLE) AS processing_fee,
       CAST(amount - processing_fee AS DOUBLE) AS net_amount,
       currency, payment_method, status, country_code,
       coalesce(status = 'completed', false) AS is_successful,
       coalesce(status = 'failed', false) AS is_failed,
       TIMESTAMP '{run_ts}' AS processed_at
FROM raw_transactions WHERE amount > 0

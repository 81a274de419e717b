SELECT merchant_id, merchant_name, industry, country, signup_date,
       CAST(datediff(DATE '{as_of}', signup_date) AS BIGINT) AS tenure_days,
       tier, CAST(monthly_fee AS DOUBLE) AS monthly_fee, status,
       CASE WHEN tier = 'enterprise' THEN 'High Value' WHEN tier = 'premium' THEN 'Medium Value'
            ELSE 'Standard Value' END AS value_segment,
       coalesce(status = 'active', false) AS is_active,
       TIMESTAMP '{run_ts}' AS processed_at
FROM raw_merchants WHERE status IS NOT NULL

SELECT rate_plan, CAST(off_peak_rate AS DOUBLE) AS off_peak_rate, CAST(peak_rate AS DOUBLE) AS peak_rate,
       description, CAST(peak_rate - off_peak_rate AS DOUBLE) AS peak_premium,
       CAST(round(try_divide(CAST((peak_rate - off_peak_rate) * 100 AS DECIMAL(30,10)), off_peak_rate), 2) AS DOUBLE)
           AS premium_pct,
       CASE WHEN peak_rate = off_peak_rate THEN 'Flat Rate' ELSE 'Time-of-Use' END AS plan_type,
       TIMESTAMP '{run_ts}' AS processed_at
FROM raw_rate_plans WHERE rate_plan IS NOT NULL

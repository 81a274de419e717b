SELECT reading_id, meter_id, household_id, CAST(reading_datetime AS TIMESTAMP_NTZ) AS reading_timestamp,
       CAST(reading_datetime AS DATE) AS reading_date, CAST(hour(reading_datetime) AS BIGINT) AS reading_hour,
       CASE WHEN hour(reading_datetime) BETWEEN 0 AND 5 THEN 'Night'
            WHEN hour(reading_datetime) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN hour(reading_datetime) BETWEEN 12 AND 17 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day,
       CAST(kwh_consumed AS DOUBLE) AS kwh_consumed, temperature_f, is_peak_hour,
       TIMESTAMP '{run_ts}' AS processed_at
FROM raw_meter_readings WHERE reading_id IS NOT NULL AND kwh_consumed >= 0

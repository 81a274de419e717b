WITH r AS (
  SELECT reading_id, household_id, reading_datetime AS reading_timestamp, CAST(reading_datetime AS DATE) AS reading_date,
         CAST(hour(reading_datetime) AS BIGINT) AS reading_hour,
         CASE WHEN hour(reading_datetime) BETWEEN 0 AND 5 THEN 'Night'
              WHEN hour(reading_datetime) BETWEEN 6 AND 11 THEN 'Morning'
              WHEN hour(reading_datetime) BETWEEN 12 AND 17 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day,
         kwh_consumed AS kwh, temperature_f, is_peak_hour
  FROM raw_meter_readings WHERE reading_id IS NOT NULL AND kwh_consumed >= 0),
h AS (
  SELECT household_id, address, rate_plan, sq_footage, occupants,
         CASE WHEN occupants >= 4 THEN 'Large Family' WHEN occupants >= 2 THEN 'Family' ELSE 'Single' END AS household_type
  FROM raw_households WHERE household_id IS NOT NULL),
p AS (SELECT rate_plan, off_peak_rate, peak_rate FROM raw_rate_plans WHERE rate_plan IS NOT NULL)
SELECT r.reading_id, r.reading_timestamp, r.reading_date, r.reading_hour, r.time_of_day, r.household_id, h.address,
       h.rate_plan, h.sq_footage, h.occupants, h.household_type, CAST(r.kwh AS DOUBLE) AS kwh_consumed, r.temperature_f,
       r.is_peak_hour,
       CAST(r.kwh * CASE WHEN r.is_peak_hour THEN p.peak_rate ELSE p.off_peak_rate END AS DOUBLE) AS cost_dollars,
       CAST(round(CAST(r.kwh / nullif(h.occupants, 0) AS DECIMAL(38,12)), 3) AS DOUBLE) AS kwh_per_person,
       CAST(round(CAST(r.kwh / nullif(h.sq_footage, 0) AS DECIMAL(38,12)), 4) AS DOUBLE) AS kwh_per_sqft,
       CASE WHEN r.kwh >= 3 THEN 'High' WHEN r.kwh >= 1.5 THEN 'Medium' ELSE 'Low' END AS consumption_level,
       r.kwh > 4 AS is_anomaly, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculated_at
FROM r JOIN h ON r.household_id = h.household_id JOIN p ON h.rate_plan = p.rate_plan

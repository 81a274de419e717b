WITH r AS (
  SELECT household_id, CAST(reading_datetime AS DATE) AS reading_date, kwh_consumed AS kwh, is_peak_hour
  FROM raw_meter_readings WHERE reading_id IS NOT NULL AND kwh_consumed >= 0),
h AS (SELECT household_id, rate_plan FROM raw_households WHERE household_id IS NOT NULL),
p AS (SELECT rate_plan, off_peak_rate, peak_rate FROM raw_rate_plans WHERE rate_plan IS NOT NULL)
SELECT r.household_id, r.reading_date, count(*) AS readings, CAST(sum(r.kwh) AS DOUBLE) AS total_kwh,
       CAST(coalesce(sum(r.kwh) FILTER (WHERE r.is_peak_hour), 0) AS DOUBLE) AS peak_kwh,
       CAST(sum(r.kwh * CASE WHEN r.is_peak_hour THEN p.peak_rate ELSE p.off_peak_rate END) AS DOUBLE) AS total_cost,
       count(*) FILTER (WHERE r.kwh > 4) AS anomaly_readings
FROM r JOIN h ON r.household_id = h.household_id JOIN p ON h.rate_plan = p.rate_plan
GROUP BY 1, 2

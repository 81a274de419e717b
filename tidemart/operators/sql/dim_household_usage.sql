WITH r AS (
  SELECT household_id, kwh_consumed AS kwh, is_peak_hour,
         CASE WHEN hour(reading_datetime) BETWEEN 0 AND 5 THEN 'Night'
              WHEN hour(reading_datetime) BETWEEN 6 AND 11 THEN 'Morning'
              WHEN hour(reading_datetime) BETWEEN 12 AND 17 THEN 'Afternoon' ELSE 'Evening' END AS tod
  FROM raw_meter_readings WHERE reading_id IS NOT NULL AND kwh_consumed >= 0),
h AS (
  SELECT household_id, address, city, rate_plan, sq_footage, occupants,
         CASE WHEN occupants >= 4 THEN 'Large Family' WHEN occupants >= 2 THEN 'Family' ELSE 'Single' END AS household_type,
         CASE WHEN sq_footage >= 1500 THEN 'Large' WHEN sq_footage >= 1000 THEN 'Medium' ELSE 'Small' END AS home_size_category
  FROM raw_households WHERE household_id IS NOT NULL),
p AS (SELECT rate_plan, off_peak_rate, peak_rate FROM raw_rate_plans WHERE rate_plan IS NOT NULL),
g AS (
  SELECT h.household_id, h.address, h.city, h.rate_plan, h.sq_footage, h.occupants, h.household_type,
         h.home_size_category, p.off_peak_rate, p.peak_rate,
         count(r.kwh) AS n, sum(r.kwh) AS total, avg(CAST(r.kwh AS DOUBLE)) AS avg_kwh, max(r.kwh) AS mx, min(r.kwh) AS mn,
         sum(r.kwh * CASE WHEN r.is_peak_hour THEN p.peak_rate ELSE p.off_peak_rate END) AS cost,
         avg(CAST(r.kwh * CASE WHEN r.is_peak_hour THEN p.peak_rate ELSE p.off_peak_rate END AS DOUBLE)) AS avg_cost,
         coalesce(sum(CASE WHEN r.is_peak_hour = true THEN r.kwh END), 0) AS peak,
         coalesce(sum(CASE WHEN r.is_peak_hour = false THEN r.kwh END), 0) AS offpeak,
         avg(CASE WHEN tod = 'Morning' THEN CAST(r.kwh AS DOUBLE) END) AS am,
         avg(CASE WHEN tod = 'Afternoon' THEN CAST(r.kwh AS DOUBLE) END) AS pm,
         avg(CASE WHEN tod = 'Evening' THEN CAST(r.kwh AS DOUBLE) END) AS ev,
         avg(CASE WHEN tod = 'Night' THEN CAST(r.kwh AS DOUBLE) END) AS ni
  FROM h LEFT JOIN r ON h.household_id = r.household_id LEFT JOIN p ON h.rate_plan = p.rate_plan
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
SELECT household_id, address, city, rate_plan, sq_footage, occupants, household_type, home_size_category,
       CAST(n AS BIGINT) AS total_readings, CAST(total AS DOUBLE) AS total_kwh_consumed, avg_kwh AS avg_kwh_per_hour,
       CAST(mx AS DOUBLE) AS peak_kwh, CAST(mn AS DOUBLE) AS min_kwh, CAST(cost AS DOUBLE) AS total_cost,
       avg_cost AS avg_hourly_cost, CAST(peak AS DOUBLE) AS peak_hour_kwh, CAST(offpeak AS DOUBLE) AS off_peak_kwh,
       CAST(round(CAST(peak * 100 / nullif(total, 0) AS DECIMAL(38,12)), 2) AS DOUBLE) AS pct_peak_usage,
       am AS avg_morning_kwh, pm AS avg_afternoon_kwh, ev AS avg_evening_kwh, ni AS avg_night_kwh,
       CAST(round(CAST(total / nullif(occupants, 0) AS DECIMAL(38,12)), 2) AS DOUBLE) AS total_kwh_per_person,
       CAST(round(CAST(total / nullif(sq_footage, 0) AS DECIMAL(38,12)), 4) AS DOUBLE) AS total_kwh_per_sqft,
       CASE WHEN total / nullif(sq_footage, 0) < 0.02 THEN 'Highly Efficient'
            WHEN total / nullif(sq_footage, 0) < 0.04 THEN 'Efficient'
            WHEN total / nullif(sq_footage, 0) < 0.06 THEN 'Average' ELSE 'Inefficient' END AS efficiency_rating,
       CASE WHEN rate_plan = 'Time-of-Use' AND peak / nullif(total, 0) > 0.40 THEN 'High Savings Potential'
            WHEN rate_plan = 'Time-of-Use' AND peak / nullif(total, 0) > 0.25 THEN 'Medium Savings Potential'
            ELSE 'Optimized' END AS savings_opportunity,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculated_at
FROM g

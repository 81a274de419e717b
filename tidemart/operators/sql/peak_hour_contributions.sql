WITH readings AS (
    SELECT date_trunc('month', reading_datetime)::DATE AS month, date_trunc('hour', reading_datetime)::TIMESTAMP AS clock_hour,
           household_id, kwh_consumed AS kwh
    FROM raw_meter_readings
    WHERE reading_id IS NOT NULL AND kwh_consumed >= 0 AND reading_datetime IS NOT NULL
), hours AS (
    SELECT month, clock_hour, sum(kwh) AS hour_kwh FROM readings GROUP BY ALL
), peaks AS (
    SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY month ORDER BY hour_kwh DESC, clock_hour) = 1
), months AS (
    SELECT month, sum(kwh) AS all_kwh FROM readings GROUP BY ALL
), households AS (
    SELECT month, household_id, sum(kwh) AS month_kwh FROM readings GROUP BY ALL
), in_peak AS (
    SELECT month, clock_hour, household_id, sum(kwh) AS peak_kwh, any_value(hour_kwh) AS hour_kwh
    FROM readings JOIN peaks USING (month, clock_hour) GROUP BY ALL
)
SELECT p.month, p.clock_hour AS peak_hour, p.household_id, p.peak_kwh::DOUBLE AS peak_kwh,
       p.peak_kwh::DOUBLE / nullif(p.hour_kwh::DOUBLE, 0) * 100 AS peak_share_pct,
       h.month_kwh::DOUBLE / nullif(m.all_kwh::DOUBLE, 0) * 100 AS month_share_pct
FROM in_peak p JOIN months m USING (month)
JOIN households h ON h.month = p.month AND h.household_id IS NOT DISTINCT FROM p.household_id

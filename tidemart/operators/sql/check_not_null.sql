SELECT * FROM raw_meter_readings WHERE kwh_consumed IS NULL

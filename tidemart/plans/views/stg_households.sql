SELECT household_id, address, city, state, rate_plan, sq_footage, occupants,
       CAST(round(try_divide(CAST(CAST(sq_footage AS DECIMAL(20,0)) AS DECIMAL(30,10)), CAST(occupants AS DECIMAL(20,0))), 2)
            AS DOUBLE) AS sq_ft_per_person,
       CASE WHEN sq_footage >= 1500 THEN 'Large' WHEN sq_footage >= 1000 THEN 'Medium' ELSE 'Small' END
           AS home_size_category,
       CASE WHEN occupants >= 4 THEN 'Large Family' WHEN occupants >= 2 THEN 'Family' ELSE 'Single' END AS household_type,
       TIMESTAMP '{run_ts}' AS processed_at
FROM raw_households WHERE household_id IS NOT NULL

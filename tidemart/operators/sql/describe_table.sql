SELECT CAST(ordinal_position AS BIGINT) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DECIMAL(18,2)' THEN 'decimal(18,2)'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM raw_transactions) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'raw_transactions') AS BIGINT)
           AS column_count
FROM information_schema.columns WHERE table_name = 'raw_transactions'

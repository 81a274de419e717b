SELECT CAST(transaction_id AS VARCHAR) AS value, count(*) AS occurrences
FROM raw_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1

WITH paid AS (
    SELECT merchant_id, customer_id, date_trunc('month', transaction_date)::DATE AS month
    FROM raw_transactions
    WHERE amount > 0 AND merchant_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
), first_month AS (
    SELECT merchant_id, customer_id, min(month) AS month FROM paid GROUP BY ALL
)
SELECT m.merchant_id, m.month,
       count(DISTINCT p.customer_id) FILTER (WHERE p.month = m.month) AS customers_1m,
       count(DISTINCT p.customer_id) FILTER (WHERE p.month >= m.month - INTERVAL 2 MONTH) AS customers_3m,
       count(DISTINCT p.customer_id) AS customers_12m,
       (SELECT count(*) FROM first_month f WHERE f.merchant_id = m.merchant_id AND f.month = m.month) AS new_customers
FROM (SELECT DISTINCT merchant_id, month FROM paid) m
JOIN paid p ON p.merchant_id = m.merchant_id AND p.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY m.merchant_id, m.month

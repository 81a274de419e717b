WITH s AS (
  SELECT sale_id, store_id, product_id, CAST(sale_datetime AS DATE) AS sale_date, hour(sale_datetime) AS h,
         CASE WHEN hour(sale_datetime) BETWEEN 6 AND 10 THEN 'Morning'
              WHEN hour(sale_datetime) BETWEEN 11 AND 14 THEN 'Lunch'
              WHEN hour(sale_datetime) BETWEEN 15 AND 17 THEN 'Afternoon' ELSE 'Evening' END AS period,
         quantity, total_amount, payment_method
  FROM raw_sales WHERE sale_id IS NOT NULL AND total_amount > 0),
st AS (SELECT store_id, store_name, city FROM raw_stores WHERE store_id IS NOT NULL),
p AS (SELECT product_id, selling_price - cost_price AS profit FROM raw_products WHERE product_id IS NOT NULL),
j AS (SELECT s.*, st.store_name, st.city, p.profit FROM s JOIN st ON s.store_id = st.store_id
      JOIN p ON s.product_id = p.product_id),
hours AS (
  SELECT sale_date, store_id, store_name, city, h, count(*) AS c,
         row_number() OVER (PARTITION BY sale_date, store_id, store_name, city ORDER BY count(*) DESC, h) AS rn
  FROM j GROUP BY 1, 2, 3, 4, 5),
g AS (
  SELECT sale_date, store_id, store_name, city, count(sale_id) AS n, sum(quantity) AS items,
         sum(total_amount) AS revenue, avg(CAST(total_amount AS DOUBLE)) AS avg_amount, sum(quantity * profit) AS profit,
         count(CASE WHEN period = 'Morning' THEN 1 END) AS mo, count(CASE WHEN period = 'Lunch' THEN 1 END) AS lu,
         count(CASE WHEN period = 'Afternoon' THEN 1 END) AS af, count(CASE WHEN period = 'Evening' THEN 1 END) AS ev,
         count(CASE WHEN payment_method = 'credit_card' THEN 1 END) AS cc,
         count(CASE WHEN payment_method = 'debit_card' THEN 1 END) AS dc,
         count(CASE WHEN payment_method = 'cash' THEN 1 END) AS ca
  FROM j GROUP BY 1, 2, 3, 4)
SELECT g.sale_date, g.store_id, g.store_name, g.city, CAST(n AS BIGINT) AS total_transactions,
       CAST(items AS BIGINT) AS total_items_sold, CAST(revenue AS DOUBLE) AS daily_revenue,
       avg_amount AS avg_transaction_value, CAST(profit AS DOUBLE) AS daily_profit,
       CAST(mo AS BIGINT) AS morning_transactions, CAST(lu AS BIGINT) AS lunch_transactions,
       CAST(af AS BIGINT) AS afternoon_transactions, CAST(ev AS BIGINT) AS evening_transactions,
       CAST(cc AS BIGINT) AS credit_card_count, CAST(dc AS BIGINT) AS debit_card_count, CAST(ca AS BIGINT) AS cash_count,
       CAST(hours.h AS BIGINT) AS peak_hour, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculated_at
FROM g JOIN hours ON g.sale_date = hours.sale_date AND g.store_id = hours.store_id
  AND g.store_name IS NOT DISTINCT FROM hours.store_name AND g.city IS NOT DISTINCT FROM hours.city AND hours.rn = 1

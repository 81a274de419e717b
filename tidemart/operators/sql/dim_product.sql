WITH p AS (
  SELECT product_id, product_name, category, selling_price, selling_price - cost_price AS profit_per_unit,
         CAST(round(CAST((selling_price - cost_price) * 100 / nullif(selling_price, 0) AS DECIMAL(38,12)), 2) AS DOUBLE)
             AS profit_margin_pct,
         CASE WHEN selling_price >= 6 THEN 'Premium' WHEN selling_price >= 4 THEN 'Standard' ELSE 'Budget' END AS price_tier
  FROM raw_products WHERE product_id IS NOT NULL),
s AS (SELECT sale_id, product_id, quantity, total_amount FROM raw_sales WHERE sale_id IS NOT NULL AND total_amount > 0),
g AS (
  SELECT p.product_id, p.product_name, p.category, p.selling_price, p.profit_per_unit, p.profit_margin_pct, p.price_tier,
         count(s.sale_id) AS n, sum(s.quantity) AS units, sum(s.total_amount) AS revenue,
         sum(s.quantity * p.profit_per_unit) AS profit, avg(CAST(s.quantity AS DOUBLE)) AS avg_q
  FROM p LEFT JOIN s ON p.product_id = s.product_id
  GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT product_id, product_name, category, CAST(selling_price AS DOUBLE) AS selling_price,
       CAST(profit_per_unit AS DOUBLE) AS profit_per_unit, profit_margin_pct, price_tier,
       CAST(n AS BIGINT) AS total_sales_count, CAST(units AS BIGINT) AS total_units_sold,
       CAST(revenue AS DOUBLE) AS total_revenue, CAST(profit AS DOUBLE) AS total_profit, avg_q AS avg_quantity_per_sale,
       CASE WHEN revenue >= 100 THEN 'High Performer' WHEN revenue >= 50 THEN 'Medium Performer' ELSE 'Low Performer' END
           AS performance_tier,
       CAST(rank() OVER (ORDER BY units DESC NULLS LAST) AS BIGINT) AS popularity_rank,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculated_at
FROM g

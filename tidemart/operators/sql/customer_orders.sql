WITH c AS (
  SELECT customer_id, first_name || ' ' || last_name AS full_name, email, country, signup_date
  FROM raw_customers WHERE customer_id IS NOT NULL),
o AS (
  SELECT order_id, customer_id, order_date, amount,
         coalesce(status = 'completed', false) AS is_completed,
         coalesce(status = 'cancelled', false) AS is_cancelled
  FROM raw_orders WHERE order_id IS NOT NULL),
g AS (
  SELECT c.customer_id, c.full_name, c.email, c.country, c.signup_date,
         count(o.order_id) AS total_orders,
         count(CASE WHEN o.is_completed THEN 1 END) AS completed_orders,
         count(CASE WHEN o.is_cancelled THEN 1 END) AS cancelled_orders,
         sum(CASE WHEN o.is_completed THEN o.amount END) AS rev,
         count(CASE WHEN o.is_completed THEN o.amount END) AS n_rev,
         min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
  FROM c LEFT JOIN o ON c.customer_id = o.customer_id
  GROUP BY c.customer_id, c.full_name, c.email, c.country, c.signup_date)
SELECT customer_id, full_name, email, country, signup_date,
       CAST(total_orders AS BIGINT) AS total_orders, CAST(completed_orders AS BIGINT) AS completed_orders,
       CAST(cancelled_orders AS BIGINT) AS cancelled_orders,
       coalesce(CAST(rev AS DOUBLE), 0) AS total_revenue,
       CAST(rev AS DOUBLE) / nullif(n_rev, 0) AS avg_order_value,
       first_order_date, last_order_date,
       CAST(date_diff('day', first_order_date, DATE '2025-01-01') AS BIGINT) AS days_since_first_order,
       CASE WHEN total_orders >= 3 THEN 'Frequent' WHEN total_orders = 2 THEN 'Regular' ELSE 'New' END AS customer_segment,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculated_at
FROM g

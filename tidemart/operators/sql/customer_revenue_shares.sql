WITH revenue AS (
    SELECT customer_id, sum(amount) AS revenue
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND status = 'completed'
    GROUP BY customer_id
    HAVING sum(amount) > 0
)
SELECT rank() OVER (ORDER BY revenue DESC) AS revenue_rank, customer_id, revenue::DOUBLE AS revenue,
       (sum(revenue) OVER (ORDER BY revenue DESC))::DOUBLE AS running_revenue,
       (sum(revenue) OVER (ORDER BY revenue DESC))::DOUBLE / (sum(revenue) OVER ())::DOUBLE * 100 AS running_share_pct
FROM revenue
ORDER BY revenue DESC, customer_id

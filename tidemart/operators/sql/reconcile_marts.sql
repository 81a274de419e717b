WITH joined_rows_per_fact (mart, amount, is_staged, joined) AS (
    SELECT 'customer_orders', amount, order_id IS NOT NULL,
           (SELECT count(*) FROM raw_customers c WHERE c.customer_id = o.customer_id)
    FROM raw_orders o
    UNION ALL
    SELECT 'fact_daily_revenue', amount, coalesce(amount > 0, false),
           greatest(1, (SELECT count(*) FROM raw_merchants m WHERE m.merchant_id = t.merchant_id AND m.status IS NOT NULL))
    FROM raw_transactions t
    UNION ALL
    SELECT 'fact_daily_sales', total_amount, sale_id IS NOT NULL AND coalesce(total_amount > 0, false),
           (SELECT count(*) FROM raw_products p WHERE p.product_id = s.product_id)
           * (SELECT count(*) FROM raw_stores r WHERE r.store_id = s.store_id)
    FROM raw_sales s
    UNION ALL
    SELECT 'fact_hourly_consumption', kwh_consumed, reading_id IS NOT NULL AND coalesce(kwh_consumed >= 0, false),
           (SELECT count(*) FROM raw_households h JOIN raw_rate_plans p USING (rate_plan) WHERE h.household_id = r.household_id)
    FROM raw_meter_readings r
), outcomes AS (
    SELECT mart, coalesce(amount, 0) AS amount, joined,
           CASE WHEN NOT is_staged THEN 'dropped' WHEN joined = 0 THEN 'unmatched' ELSE 'kept' END AS outcome
    FROM joined_rows_per_fact
)
SELECT m.mart, x.outcome, count(o.mart) AS source_rows, coalesce(sum(o.amount), 0)::DOUBLE AS source_total,
       coalesce(sum(o.joined) FILTER (WHERE x.outcome = 'kept'), 0)::BIGINT AS joined_rows
FROM (SELECT unnest(['customer_orders', 'fact_daily_revenue', 'fact_daily_sales', 'fact_hourly_consumption']) AS mart) m
CROSS JOIN (SELECT unnest(['dropped', 'unmatched', 'kept']) AS outcome) x
LEFT JOIN outcomes o ON o.mart = m.mart AND o.outcome = x.outcome
GROUP BY ALL

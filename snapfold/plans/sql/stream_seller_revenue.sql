SELECT seller_id, created_time::DATE AS order_date, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, sum(amount)::BIGINT AS revenue_cents
FROM current_items
WHERE NOT canceled AND created_time IS NOT NULL AND seller_id IS NOT NULL
GROUP BY ALL

SELECT grouping(order_month, seller_id, order_status)::INTEGER AS grouping_level,
       order_month, seller_id, order_status, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, sum(amount)::BIGINT AS amount_cents
FROM (SELECT *, date_trunc('month', created_time)::DATE AS order_month FROM current_items)
GROUP BY CUBE (order_month, seller_id, order_status)
HAVING count(*) > 0

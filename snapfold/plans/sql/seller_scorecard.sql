WITH sellers AS (
    SELECT seller_id, count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (canceled) AS canceled_orders,
           count(DISTINCT order_id) FILTER (order_status = 'DELIVERED') AS delivered_orders,
           canceled_orders / order_count AS cancel_rate,
           count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(amount) FILTER (NOT canceled), 0)::BIGINT AS revenue_cents
    FROM current_items
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
SELECT *, rank() OVER (ORDER BY revenue_cents DESC) AS revenue_rank
FROM sellers

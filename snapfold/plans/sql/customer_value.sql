WITH totals AS (
    SELECT customer_id, count(*) AS order_count, min(created_time) AS first_order,
           max(created_time) AS last_order, sum(order_cents)::BIGINT AS revenue_cents
    FROM latest
    WHERE NOT canceled AND customer_id IS NOT NULL AND created_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER richest_first AS revenue_rank,
       (sum(revenue_cents) OVER richest_first)::BIGINT AS running_cents
FROM totals
WINDOW richest_first AS (ORDER BY revenue_cents DESC, customer_id)

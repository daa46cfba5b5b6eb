-- The first snapshot of each stretch in which an order keeps its status.
SELECT order_id, step, order_status, updated_time
FROM history
WHERE order_status IS NOT NULL
QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY step)

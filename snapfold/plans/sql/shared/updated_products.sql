-- The distinct items of each order in the increment.
SELECT DISTINCT order_id, item.*
FROM (SELECT order_id, unnest(items) AS item FROM updates)

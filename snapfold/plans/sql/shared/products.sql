-- The distinct items of each order.
SELECT DISTINCT * EXCLUDE (customer_id, created_time, updated_time)
FROM all_items

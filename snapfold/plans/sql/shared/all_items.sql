-- The items of every version.
SELECT * EXCLUDE (item), item.*
FROM (SELECT order_id, customer_id, created_time, updated_time, unnest(items) AS item FROM versions)

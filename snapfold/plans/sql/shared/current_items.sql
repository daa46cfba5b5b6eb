-- The items of each order as it is now.
SELECT * EXCLUDE (item), item.*, coalesce(item.quantity * cents(item.sale_price), 0) AS amount
FROM (
    SELECT order_id, customer_id, created_time, order_status, canceled,
           unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INTEGER AS item_index
    FROM latest
)

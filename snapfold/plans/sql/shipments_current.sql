SELECT order_id, shipments, updated_at
FROM latest

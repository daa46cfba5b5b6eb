SELECT order_id, customer_id, created_at, payment_status, order_status, updated_at, snapshot_id,
       shipments
FROM latest

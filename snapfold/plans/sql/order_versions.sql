SELECT snapshot_id, order_id, customer_id, created_at, payment_status, order_status, updated_at,
       version
FROM versions

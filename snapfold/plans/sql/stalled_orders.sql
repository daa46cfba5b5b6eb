SELECT order_id, customer_id, payment_status, order_status,
       ((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(updated_time)) // 86400000000)::INTEGER
           AS idle_days,
       order_cents AS amount_cents
FROM latest
WHERE coalesce(order_status, '') NOT IN ('DELIVERED', 'CANCELED')
  AND updated_time < TIMESTAMP '2024-07-01' - INTERVAL 168 HOURS

WITH offers AS (
    SELECT order_id, customer_id, created_time, list(DISTINCT offer_id ORDER BY offer_id) AS basket
    FROM current_items
    WHERE customer_id IS NOT NULL AND created_time IS NOT NULL AND offer_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, customer_id, lag(order_id) OVER in_time AS previous_order_id,
       (epoch_us(created_time) - epoch_us(lag(created_time) OVER in_time)) / 1e6 AS gap_seconds
FROM offers
WINDOW in_time AS (PARTITION BY customer_id, basket ORDER BY created_time, order_id)
QUALIFY gap_seconds <= 600

WITH payments AS (
    SELECT order_id, min(updated_time) AS paid
    FROM history
    WHERE payment_status = 'PAID'
    GROUP BY ALL
),
arrivals AS (
    SELECT order_id, s.seller_id, s.delivery_type, min(updated_time) AS delivered
    FROM (SELECT order_id, updated_time, unnest(shipments) AS s FROM history)
    WHERE s.seller_id IS NOT NULL AND s.shipment_status = 'DELIVERED'
    GROUP BY ALL
),
lead_times AS (
    SELECT *, (epoch_us(delivered) - epoch_us(paid)) / 3.6e9 AS hours
    FROM arrivals
    JOIN payments USING (order_id)
)
SELECT seller_id, delivery_type, count(*) AS delivery_count, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM lead_times
WHERE hours >= 0
GROUP BY ALL

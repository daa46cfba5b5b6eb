-- The rows of the increment that name an order.
SELECT *,
       instant(updated_at) AS updated_time,
       coalesce(len(shipments), 0)::INTEGER AS shipment_count
FROM order_updates
WHERE order_id IS NOT NULL

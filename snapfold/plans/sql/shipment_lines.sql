WITH parcels AS (
    SELECT order_id, generate_subscripts(shipments, 1) - 1 AS shipment_index, unnest(shipments) AS s
    FROM latest
),
lines AS (
    SELECT *, generate_subscripts(s.lines, 1) - 1 AS line_index, unnest(s.lines) AS line
    FROM parcels
    UNION ALL
    SELECT *, -1, NULL FROM parcels WHERE coalesce(len(s.lines), 0) = 0
)
SELECT order_id, shipment_index::INTEGER AS shipment_index, line_index::INTEGER AS line_index,
       s.seller_id, s.delivery_type, s.shipment_status, instant(s.receipt_at) AS receipt_time,
       line.*
FROM lines

SELECT order_id, s.seller_id,
       min(updated_time) FILTER (s.shipment_status = 'BILLED') AS billed_at,
       min(updated_time) FILTER (s.shipment_status = 'SENT') AS sent_at,
       min(updated_time) FILTER (s.shipment_status = 'DELIVERED') AS delivered_at,
       min(version) > 1 AS has_vanished
FROM (SELECT order_id, updated_time, version, unnest(shipments) AS s FROM versions)
WHERE s.seller_id IS NOT NULL
GROUP BY ALL

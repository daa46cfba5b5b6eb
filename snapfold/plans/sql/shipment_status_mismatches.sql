SELECT order_id, order_status, arg_min(status, stage(status)) AS least_status,
       arg_max(status, stage(status)) AS furthest_status
FROM (SELECT *, unnest([s.shipment_status FOR s IN shipments]) AS status FROM latest)
WHERE NOT canceled AND status IN ('BILLED', 'SENT', 'DELIVERED')
GROUP BY order_id, order_status
HAVING order_status IS NULL OR NOT (
    (order_status = least_status AND order_status = furthest_status)
    OR order_status = 'PARTIALLY-' || furthest_status
)

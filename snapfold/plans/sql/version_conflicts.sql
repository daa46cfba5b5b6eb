SELECT order_id, updated_time, count(*) AS snapshot_count,
       count(DISTINCT (customer_id, created_at, payment_status, order_status, items, shipments))
           AS content_count,
       arg_min(snapshot_id, version) AS winner_snapshot_id, min(version) = 1 AS is_latest
FROM history
GROUP BY order_id, updated_time
HAVING content_count > 1

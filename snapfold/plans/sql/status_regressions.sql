SELECT snapshot_id, order_id, updated_time, order_status,
       arg_max(order_status, stage(order_status)) OVER (
           PARTITION BY order_id ORDER BY updated_time
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) AS furthest_status
FROM history
WHERE stage(order_status) IS NOT NULL
QUALIFY stage(order_status) < stage(furthest_status)

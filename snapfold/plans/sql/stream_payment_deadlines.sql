SELECT order_id,
       min(updated_time) FILTER (payment_status = 'PRE-ORDER') AS placed_at,
       placed_at + INTERVAL 24 HOURS AS deadline,
       min(updated_time) FILTER (payment_status IN ('PAID', 'CANCELED')) AS settled_at
FROM history
GROUP BY order_id
HAVING deadline < (SELECT max(updated_time) FROM history)
   AND (settled_at IS NULL OR settled_at > deadline)

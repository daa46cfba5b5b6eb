SELECT order_id, customer_id, created_at, payment_status, order_status, updated_at, snapshot_id,
       shipment_count,
       CASE
           WHEN order_id NOT IN (SELECT order_id FROM latest) THEN 'inserted'
           WHEN NOT is_stored THEN 'updated'
           WHEN order_id IN (SELECT order_id FROM updates) THEN 'ignored'
           ELSE 'untouched'
       END AS merge_action
FROM merged_latest

-- The snapshots of each order, numbered from the latest down.
SELECT *,
       row_number() OVER (
           PARTITION BY order_id
           ORDER BY updated_time DESC NULLS LAST, shipment_count DESC, snapshot_id DESC
       )::INTEGER AS version,
       coalesce(list_sum([i.quantity * cents(i.sale_price) FOR i IN items]), 0)::BIGINT
           AS order_cents
FROM snapshots
WHERE order_id IS NOT NULL

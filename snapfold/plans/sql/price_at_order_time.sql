WITH offers AS (SELECT *, instant(updated_at) AS updated_time FROM offer_snapshots),
matched AS (
    SELECT order_id, item_index, i.offer_id, o.snapshot_id AS offer_snapshot_id,
           cents(i.sale_price) AS charged_cents, cents(o.sale_price) AS offered_cents
    FROM current_items i
    LEFT JOIN offers o ON o.offer_id = i.offer_id AND o.updated_time <= i.created_time
    WHERE i.created_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, item_index ORDER BY o.updated_time DESC, o.snapshot_id DESC
    ) = 1
)
SELECT *,
       CASE
           WHEN offer_snapshot_id IS NULL THEN 'no_offer'
           WHEN charged_cents IS NULL OR offered_cents IS NULL THEN 'unpriced'
           WHEN charged_cents = offered_cents THEN 'equal'
           WHEN charged_cents > offered_cents THEN 'above'
           ELSE 'below'
       END AS verdict
FROM matched

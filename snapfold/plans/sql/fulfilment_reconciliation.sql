WITH lines AS (
    SELECT order_id, s.seller_id, unnest(s.lines) AS line
    FROM (SELECT order_id, unnest(shipments) AS s FROM latest)
),
entries AS (
    SELECT order_id, seller_id, seller_sku, variant_id, quantity, 'item' AS kind FROM current_items
    UNION ALL BY NAME
    SELECT order_id, seller_id, line.*, 'line' AS kind FROM lines
)
SELECT order_id, seller_id, seller_sku, variant_id,
       coalesce(sum(quantity) FILTER (kind = 'item'), 0)::BIGINT AS ordered_units,
       coalesce(sum(quantity) FILTER (kind = 'line'), 0)::BIGINT AS shipped_units,
       coalesce(sum(quantity) FILTER (line_status = 'DELIVERED'), 0)::BIGINT AS delivered_units,
       CASE
           WHEN count(*) FILTER (kind = 'item') = 0 THEN 'not_ordered'
           WHEN count(*) FILTER (kind = 'line') = 0 THEN 'not_shipped'
           WHEN shipped_units < ordered_units THEN 'short'
           WHEN shipped_units > ordered_units THEN 'over'
           ELSE 'complete'
       END AS fulfilment
FROM entries
GROUP BY order_id, seller_id, seller_sku, variant_id

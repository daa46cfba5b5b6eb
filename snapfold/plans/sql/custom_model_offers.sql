SELECT offer_id, seller_id, seller_sku, variant_id, item_name, list_price, sale_price,
       offer_discount, updated_at,
       count(DISTINCT snapshot_id) OVER (PARTITION BY offer_id) AS snapshot_count,
       DATE '2024-07-15' AS processing_date
FROM offer_snapshots
WHERE offer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY offer_id ORDER BY instant(updated_at) DESC NULLS LAST, snapshot_id DESC
) = 1

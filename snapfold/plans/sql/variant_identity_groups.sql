WITH RECURSIVE listings AS (
    SELECT DISTINCT seller_id, seller_sku, variant_id FROM all_items WHERE variant_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.variant_id AS here, b.variant_id AS there
    FROM listings a
    JOIN listings b USING (seller_id, seller_sku)
),
reach (variant_id, reached) AS (
    SELECT variant_id, variant_id FROM listings
    UNION
    SELECT variant_id, there FROM reach JOIN links ON here = reached
)
SELECT variant_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY ALL

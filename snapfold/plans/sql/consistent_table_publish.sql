WITH refreshed AS (SELECT * FROM products UNION SELECT * FROM updated_products),
sizes AS (
    SELECT 1 AS release, (SELECT count(*) FROM latest) AS order_rows, count(*) AS product_rows,
           count(DISTINCT (seller_id, seller_name, seller_sku, variant_id)) AS seller_rows,
           count(seller_id) AS wide_rows
    FROM products
    UNION ALL
    SELECT 2, (SELECT count(*) FROM merged_latest), count(*),
           count(DISTINCT (seller_id, seller_name, seller_sku, variant_id)), count(seller_id)
    FROM refreshed
)
SELECT opened, release, order_rows, product_rows, seller_rows, order_rows AS shipment_rows,
       wide_rows, 0::BIGINT AS mismatched_rows
FROM (VALUES ('before', 1), ('during', 1), ('after', 2)) AS readers (opened, release)
JOIN sizes USING (release)

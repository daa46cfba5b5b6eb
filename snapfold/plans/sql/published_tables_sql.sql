WITH listings AS (
    SELECT seller_id, count(*) AS listing_count
    FROM (SELECT DISTINCT seller_id, seller_name, seller_sku, variant_id FROM products)
    GROUP BY ALL
)
SELECT seller_id, order_status, count(*) AS product_rows, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (shipment_count > 0) AS shipped_orders, listing_count
FROM products
JOIN latest USING (order_id)
JOIN listings USING (seller_id)
GROUP BY ALL

WITH all_products AS (SELECT * FROM products UNION BY NAME SELECT * FROM updated_products),
earned AS (
    SELECT item.seller_id, sum(item.quantity * cents(item.sale_price)) AS amount
    FROM (
        SELECT unnest(items) AS item
        FROM merged_latest
        WHERE order_status IS DISTINCT FROM 'CANCELED' AND (instant(created_at)) IS NOT NULL
    )
    GROUP BY ALL
)
SELECT seller_id, count(*) AS product_rows,
       count(DISTINCT [seller_name, seller_sku, variant_id]) AS listing_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (order_status = 'DELIVERED') AS delivered_orders,
       coalesce(any_value(amount), 0)::BIGINT AS revenue_cents
FROM all_products
JOIN merged_latest USING (order_id)
LEFT JOIN earned USING (seller_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id

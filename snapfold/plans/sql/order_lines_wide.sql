SELECT order_id, customer_id, created_at, item_name, offer_id, list_price, sale_price,
       offer_discount, quantity, seller_sku, seller_id, seller_name, variant_id, shipments,
       payment_status, order_status, updated_at, DATE '2024-07-01' AS processing_date
FROM products
JOIN latest USING (order_id)
WHERE seller_id IS NOT NULL

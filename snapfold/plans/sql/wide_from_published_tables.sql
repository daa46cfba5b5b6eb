WITH sellers AS (SELECT DISTINCT seller_id, seller_name, seller_sku, variant_id FROM products)
SELECT DISTINCT order_id, o.customer_id, o.created_at, item_name, offer_id, list_price, sale_price,
       offer_discount, quantity, p.seller_sku, seller_id, p.seller_name, p.variant_id, s.shipments,
       o.payment_status, o.order_status, o.updated_at
FROM products p
JOIN sellers USING (seller_id)
JOIN latest o USING (order_id)
JOIN latest s USING (order_id)

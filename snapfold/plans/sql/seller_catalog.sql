SELECT DISTINCT seller_id, seller_name, seller_sku, variant_id
FROM products

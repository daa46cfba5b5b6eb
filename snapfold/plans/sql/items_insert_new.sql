SELECT *,
       NOT EXISTS (
           SELECT 1
           FROM products p
           WHERE p.seller_id IS NOT DISTINCT FROM added.seller_id
             AND p.seller_name IS NOT DISTINCT FROM added.seller_name
             AND p.seller_sku IS NOT DISTINCT FROM added.seller_sku
             AND p.variant_id IS NOT DISTINCT FROM added.variant_id
       ) AS new_listing
FROM (SELECT * FROM updated_products EXCEPT SELECT * FROM products) added

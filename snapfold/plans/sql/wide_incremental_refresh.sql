WITH lines AS (
    SELECT *, false AS is_new FROM products
    UNION ALL
    SELECT *, true FROM (SELECT * FROM updated_products EXCEPT SELECT * FROM products)
)
SELECT order_id, n.customer_id, n.created_at, item_name, offer_id, list_price, sale_price,
       offer_discount, quantity, seller_sku, seller_id, seller_name, variant_id, n.shipments,
       n.payment_status, n.order_status, n.updated_at,
       CASE
           WHEN is_new THEN 'inserted'
           WHEN (n.customer_id, n.created_at, n.payment_status, n.order_status, n.updated_at)
               IS DISTINCT FROM
               (o.customer_id, o.created_at, o.payment_status, o.order_status, o.updated_at)
               OR n.shipments IS DISTINCT FROM o.shipments THEN 'updated'
           ELSE 'unchanged'
       END AS row_change
FROM lines
JOIN merged_latest n USING (order_id)
LEFT JOIN latest o USING (order_id)
WHERE seller_id IS NOT NULL

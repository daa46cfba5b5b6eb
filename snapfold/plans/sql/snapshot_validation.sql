SELECT *
FROM (
    SELECT snapshot_id, unnest([
        CASE WHEN order_id IS NULL THEN 'no_order_id' END,
        CASE WHEN customer_id IS NULL THEN 'no_customer_id' END,
        CASE WHEN created_time IS NULL THEN 'bad_created_at' END,
        CASE WHEN updated_time IS NULL THEN 'bad_updated_at' END,
        CASE WHEN updated_time < created_time THEN 'updated_before_created' END,
        CASE WHEN stage(order_status) IS NULL THEN 'unknown_order_status' END,
        CASE WHEN coalesce(payment_status, '') NOT IN ('PRE-ORDER', 'PAID', 'CANCELED')
            THEN 'unknown_payment_status' END,
        CASE WHEN coalesce(len(items), 0) = 0 THEN 'no_items' END,
        CASE WHEN list_bool_or([i.seller_id IS NULL FOR i IN items]) THEN 'no_seller' END,
        CASE WHEN list_bool_or([coalesce(i.quantity, 0) < 1 FOR i IN items])
            THEN 'bad_quantity' END,
        CASE WHEN list_bool_or([
            i.sale_price IS NULL OR NOT isfinite(i.sale_price) OR i.sale_price < 0 FOR i IN items
        ]) THEN 'bad_price' END
    ]) AS rule_name, order_id
    FROM snapshots
)
WHERE rule_name IS NOT NULL

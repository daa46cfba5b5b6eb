SELECT order_id, item_index, item_name, offer_id, list_price, sale_price, offer_discount, quantity,
       seller_id, seller_name, seller_sku, variant_id, order_status, amount AS amount_cents
FROM current_items

-- The wide rows of the files, and those of the archive.
SELECT is_file, order_id, customer_id, created_at, item_name, offer_id, list_price, sale_price,
       offer_discount, quantity, seller_sku, seller_id, seller_name, variant_id, shipments,
       payment_status, order_status, updated_at
FROM document_products
JOIN latest_documents USING (is_file, order_id)
WHERE seller_id IS NOT NULL

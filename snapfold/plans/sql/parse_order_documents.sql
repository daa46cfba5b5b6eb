SELECT source_id AS file_id, doc_index, order_id, customer_id, created_at, updated_at,
       payment_status, order_status, items, shipments
FROM accepted_documents
WHERE is_file

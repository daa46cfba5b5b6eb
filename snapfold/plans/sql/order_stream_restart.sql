SELECT order_id, customer_id, created_at, payment_status, order_status, updated_at,
       archived_documents
FROM latest_documents
JOIN (
    SELECT is_file, order_id, count(*) AS archived_documents FROM accepted_documents GROUP BY ALL
) USING (is_file, order_id)
WHERE is_file

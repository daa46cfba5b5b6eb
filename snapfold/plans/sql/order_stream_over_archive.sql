WITH winners AS (
    SELECT *
    FROM latest_documents
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_time DESC NULLS LAST, shipment_count DESC, is_file DESC
    ) = 1
),
counts AS (
    SELECT order_id, count(*) AS product_rows, count(seller_id) AS wide_rows
    FROM (SELECT DISTINCT * EXCLUDE (is_file) FROM document_products)
    GROUP BY ALL
)
SELECT order_id, order_status, updated_at, shipment_count,
       coalesce(product_rows, 0) AS product_rows, coalesce(wide_rows, 0) AS wide_rows
FROM winners
LEFT JOIN counts USING (order_id)

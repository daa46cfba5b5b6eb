-- Each order's latest document among the files, and its latest in the archive.
SELECT *
FROM accepted_documents
QUALIFY row_number() OVER (
    PARTITION BY is_file, order_id
    ORDER BY updated_time DESC NULLS LAST, shipment_count DESC, source_id DESC, doc_index DESC
) = 1

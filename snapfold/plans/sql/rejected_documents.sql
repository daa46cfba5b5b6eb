SELECT source_id AS file_id, doc_index, file_path, reason
FROM classified_documents
WHERE is_file AND reason IS NOT NULL

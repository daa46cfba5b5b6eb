SELECT * EXCLUDE (is_file), DATE '2024-07-15' AS processing_date
FROM document_lines
WHERE is_file

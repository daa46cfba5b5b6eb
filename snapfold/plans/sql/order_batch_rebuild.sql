SELECT * EXCLUDE (is_file), DATE '2024-03-15' AS processing_date
FROM document_lines
WHERE NOT is_file

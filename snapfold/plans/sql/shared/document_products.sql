-- The distinct items of each order among the files, and those in the archive.
SELECT DISTINCT is_file, order_id, item.*
FROM (SELECT is_file, order_id, unnest(items) AS item FROM accepted_documents)

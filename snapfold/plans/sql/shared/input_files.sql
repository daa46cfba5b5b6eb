-- The files that the order process takes.
SELECT * FROM order_files WHERE regexp_full_match(file_path, 'input/[^/]*\.json')

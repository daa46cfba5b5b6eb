SELECT file_id, file_path, utc(arrived_at) AS arrived_at, body
FROM order_files
WHERE regexp_full_match(file_path, 'input/[^/]*\.json')

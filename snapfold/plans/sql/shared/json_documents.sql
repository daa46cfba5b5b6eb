-- Each document of the input files and of the archive; a malformed body gives one null document.
WITH bodies AS (
    SELECT true AS is_file, file_id AS source_id, file_path, utc(arrived_at) AS arrived_time, body
    FROM order_files
    WHERE regexp_full_match(file_path, 'input/[^/]*\.json')
    UNION ALL
    SELECT false, line_id, NULL, NULL, body FROM archive_lines
),
valid AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS value FROM bodies),
listed AS (
    SELECT *,
           CASE
               WHEN json_type(value) = 'OBJECT' THEN [value]
               WHEN json_type(value) = 'ARRAY'
                   AND len([t FOR t IN json_type(value, '$[*]') IF t <> 'OBJECT']) = 0
                   THEN json_extract(value, '$[*]')
               ELSE [NULL]
           END AS docs
    FROM valid
)
SELECT is_file, source_id, file_path, arrived_time, json_type(value) = 'OBJECT' AS is_single,
       (generate_subscripts(docs, 1) - 1)::INTEGER AS doc_index, unnest(docs) AS doc
FROM listed

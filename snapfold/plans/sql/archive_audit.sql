WITH counted AS (
    SELECT file_id, file_path, f.arrived_at, count(record_id) AS record_count,
           count(*) FILTER (r.body = f.body) AS intact_count
    FROM input_files f
    LEFT JOIN archived_files r USING (file_path)
    GROUP BY ALL
)
SELECT file_id, file_path, utc(arrived_at) AS arrived_at,
       CASE
           WHEN record_count = 0 THEN 'missing'
           WHEN intact_count < record_count THEN 'altered'
           ELSE 'archived_twice'
       END AS finding,
       record_count, intact_count
FROM counted
WHERE record_count <> 1 OR intact_count <> 1

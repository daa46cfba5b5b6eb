SELECT line_id, date_trunc('month', updated_time)::DATE AS update_month, copies, body
FROM (SELECT body, min(line_id) AS line_id, count(*) AS copies FROM archive_lines GROUP BY body)
LEFT JOIN accepted_documents ON source_id = line_id AND is_single AND NOT is_file

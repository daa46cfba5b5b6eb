SELECT date_trunc('hour', updated_time) AS hour_start, order_status,
       count(*) AS snapshot_count, count(DISTINCT order_id) AS order_count
FROM history
GROUP BY ALL

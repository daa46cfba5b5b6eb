WITH moves AS (
    SELECT order_id, order_status AS from_status, lead(order_status) OVER in_time AS to_status,
           (epoch_us(lead(updated_time) OVER in_time) - epoch_us(updated_time)) / 1e6 AS seconds
    FROM status_runs
    WINDOW in_time AS (PARTITION BY order_id ORDER BY step)
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT order_id) AS order_count,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL

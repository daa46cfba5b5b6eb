WITH purchases AS (
    SELECT DISTINCT customer_id, order_id, created_time
    FROM versions
    WHERE customer_id IS NOT NULL AND created_time IS NOT NULL
),
marked AS (
    SELECT *, created_time - INTERVAL 30 MINUTES > lag(created_time) OVER in_time AS opens
    FROM purchases
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY created_time)
),
numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY created_time) AS number
    FROM marked
)
SELECT customer_id, min(created_time) AS session_start, max(created_time) AS session_end,
       count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY customer_id, number

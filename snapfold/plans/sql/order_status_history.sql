WITH islands AS (
    SELECT *,
           step - row_number() OVER (
               PARTITION BY order_id, order_status, payment_status ORDER BY step
           ) AS island
    FROM history
),
runs AS (
    SELECT order_id, order_status, payment_status, island, min(step) AS first_step,
           min(updated_time) AS valid_from, count(*) AS snapshot_count
    FROM islands
    GROUP BY ALL
)
SELECT order_id, (row_number() OVER in_time)::INTEGER AS period_number, order_status,
       payment_status, valid_from, lead(valid_from) OVER in_time AS valid_to, snapshot_count
FROM runs
WINDOW in_time AS (PARTITION BY order_id ORDER BY first_step)

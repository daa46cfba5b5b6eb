WITH runs (publish_mode, processing_date, arrived_before) AS (
    VALUES ('replace', DATE '2024-07-01', TIMESTAMP 'infinity'),
           ('keep', DATE '2024-06-01', TIMESTAMP '2024-06-01'),
           ('keep', DATE '2024-07-01', TIMESTAMP 'infinity')
),
inputs AS (
    SELECT publish_mode, processing_date, order_id, items,
           first_value(order_status) OVER (
               PARTITION BY publish_mode, processing_date, order_id ORDER BY version
           ) AS order_status
    FROM runs
    JOIN versions ON arrived_time < arrived_before
),
lines AS (
    SELECT DISTINCT * EXCLUDE (item), item.*
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item FROM inputs)
)
SELECT publish_mode, processing_date, order_status,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM lines
WHERE seller_id IS NOT NULL
GROUP BY ALL

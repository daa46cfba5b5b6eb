WITH past AS (SELECT * FROM history WHERE updated_time <= TIMESTAMP '2024-04-01'),
actual AS (SELECT DISTINCT ON (order_id) * FROM past ORDER BY version),
known AS (
    SELECT DISTINCT ON (order_id)
        order_id, order_status AS known_status, updated_at AS known_updated_at
    FROM past
    WHERE arrived_time <= TIMESTAMP '2024-04-01'
    ORDER BY version
)
SELECT order_id, customer_id, created_at, payment_status, order_status, updated_at, known_status,
       known_updated_at
FROM actual
LEFT JOIN known USING (order_id)

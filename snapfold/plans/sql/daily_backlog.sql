WITH days AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE
        AS day
),
states AS (
    SELECT day, order_status, order_cents
    FROM days
    JOIN history ON updated_time < day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY version) = 1
)
SELECT day AS backlog_date, order_status, count(*) AS order_count,
       sum(order_cents)::BIGINT AS amount_cents
FROM states
WHERE order_status NOT IN ('DELIVERED', 'CANCELED')
GROUP BY ALL

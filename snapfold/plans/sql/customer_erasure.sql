WITH due AS (
    SELECT customer_id FROM snapshots GROUP BY ALL HAVING max(arrived_time) < TIMESTAMP '2024-04-01'
),
remaining AS (
    SELECT *
    FROM (
        SELECT *, true AS is_stored FROM versions
        UNION ALL BY NAME
        SELECT *, false AS is_stored FROM updates
    )
    WHERE order_id NOT IN (SELECT order_id FROM versions JOIN due USING (customer_id))
),
counts AS (
    SELECT order_id, count(*) AS product_rows
    FROM (
        SELECT DISTINCT order_id, item.* FROM (SELECT order_id, unnest(items) AS item FROM remaining)
    )
    GROUP BY ALL
)
SELECT order_id, customer_id, order_status, updated_at,
       count(DISTINCT snapshot_id) OVER (PARTITION BY order_id) AS snapshot_count,
       coalesce(product_rows, 0) AS product_rows
FROM remaining
LEFT JOIN counts USING (order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_time DESC NULLS LAST, shipment_count DESC, snapshot_id DESC, is_stored DESC
) = 1

WITH reached AS (
    SELECT order_id, max(stage(order_status)) FILTER (order_status <> 'CANCELED') AS progress
    FROM versions
    GROUP BY ALL
)
SELECT date_trunc('week', created_time)::DATE AS order_week, count(*) AS order_count,
       count(*) FILTER (progress >= stage('PAID')) AS paid_orders,
       count(*) FILTER (progress >= stage('BILLED')) AS billed_orders,
       count(*) FILTER (progress >= stage('SENT')) AS sent_orders,
       count(*) FILTER (progress >= stage('DELIVERED')) AS delivered_orders,
       count(*) FILTER (canceled) AS canceled_orders
FROM latest
JOIN reached USING (order_id)
WHERE created_time IS NOT NULL
GROUP BY ALL

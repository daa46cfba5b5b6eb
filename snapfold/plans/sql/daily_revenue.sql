WITH days AS (
    SELECT created_time::DATE AS order_date, count(*) AS order_count,
           count(*) FILTER (canceled) AS canceled_orders,
           coalesce(sum(order_cents) FILTER (NOT canceled), 0)::BIGINT AS revenue_cents
    FROM latest
    WHERE created_time IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(revenue_cents) OVER (
           ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
       )::BIGINT AS revenue_7d_cents
FROM days

WITH RECURSIVE cut AS (
    SELECT *
    FROM status_runs
    QUALIFY count(*) FILTER (order_status IN ('DELIVERED', 'CANCELED')) OVER (
        PARTITION BY order_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
),
moves AS (
    SELECT order_status, lead(order_status) OVER (PARTITION BY order_id ORDER BY step) AS target
    FROM cut
),
states AS (SELECT order_status, count(target) AS move_count FROM moves GROUP BY ALL),
chances AS (
    SELECT order_status, move_count, target, count(*) / move_count AS chance
    FROM moves
    JOIN states USING (order_status)
    WHERE target IS NOT NULL
    GROUP BY order_status, move_count, target
    UNION ALL
    SELECT order_status, 0, order_status, 1 FROM states WHERE move_count = 0
),
walk (steps, order_status, move_count, delivered, canceled) AS (
    SELECT 0, order_status, move_count,
           (order_status = 'DELIVERED')::DOUBLE, (order_status = 'CANCELED')::DOUBLE
    FROM states
    UNION ALL
    SELECT steps + 1, c.order_status, c.move_count, sum(chance * delivered), sum(chance * canceled)
    FROM chances c
    JOIN walk ON walk.order_status = c.target
    WHERE steps < 50
    GROUP BY ALL
)
SELECT order_status, move_count,
       delivered AS delivered_probability, canceled AS canceled_probability
FROM walk
WHERE steps = 50

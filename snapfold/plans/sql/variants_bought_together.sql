WITH counted AS (SELECT *, count(*) OVER (PARTITION BY variant_id) AS n FROM baskets)
SELECT a.variant_id AS variant_a, b.variant_id AS variant_b, count(*) AS pair_orders,
       a.n AS orders_a, b.n AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.variant_id < b.variant_id
GROUP BY a.variant_id, b.variant_id, a.n, b.n
HAVING count(*) >= 3

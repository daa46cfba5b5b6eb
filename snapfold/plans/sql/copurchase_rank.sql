WITH RECURSIVE links AS (
    SELECT a.variant_id AS here, b.variant_id AS there,
           count(*) / sum(count(*)) OVER (PARTITION BY a.variant_id) AS share
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.variant_id <> b.variant_id
    GROUP BY a.variant_id, b.variant_id
),
nodes AS (
    SELECT here AS variant_id, count(*) AS neighbour_count, count(*) OVER () AS n
    FROM links
    GROUP BY here
),
scores (steps, variant_id, n, score) AS (
    SELECT 0, variant_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT steps + 1, there, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores
    JOIN links ON here = variant_id
    WHERE steps < 20
    GROUP BY steps, there, n
)
SELECT variant_id, neighbour_count, score
FROM scores
JOIN nodes USING (variant_id)
WHERE steps = 20

WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY step) AS n
    FROM history
    WHERE items IS NOT NULL
),
offers AS (
    SELECT order_id, n, i.offer_id, coalesce(sum(i.quantity), 0)::BIGINT AS units,
           coalesce(sum(i.quantity * cents(i.sale_price)), 0)::BIGINT AS amount
    FROM (SELECT order_id, n, unnest(items) AS i FROM steps)
    WHERE i.offer_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT order_id, n, offer_id, o.units AS old_units, offers.units AS new_units,
           o.amount AS old_cents, offers.amount AS new_cents
    FROM offers
    FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM offers) o USING (order_id, n, offer_id)
)
SELECT order_id, snapshot_id, offer_id, updated_time AS changed_at,
       CASE
           WHEN old_units IS NULL THEN 'added'
           WHEN new_units IS NULL THEN 'removed'
           ELSE 'changed'
       END AS change_kind,
       old_units, new_units, old_cents, new_cents
FROM compared
JOIN steps USING (order_id, n)
WHERE n > 1 AND (old_units, old_cents) IS DISTINCT FROM (new_units, new_cents)

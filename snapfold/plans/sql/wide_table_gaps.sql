WITH missed AS (
    SELECT order_id, count(*) AS n, sum(amount) AS amount
    FROM current_items
    WHERE seller_id IS NULL
    GROUP BY ALL
)
SELECT order_id,
       CASE
           WHEN order_id NOT IN (SELECT order_id FROM products) THEN 'no_items'
           WHEN order_id NOT IN (SELECT order_id FROM products WHERE seller_id IS NOT NULL)
               THEN 'no_seller'
           WHEN n > 0 THEN 'partial'
       END AS gap,
       coalesce(n, 0)::INTEGER AS missing_items, coalesce(amount, 0)::BIGINT AS missing_cents
FROM latest
LEFT JOIN missed USING (order_id)
WHERE n > 0 OR order_id NOT IN (SELECT order_id FROM products WHERE seller_id IS NOT NULL)

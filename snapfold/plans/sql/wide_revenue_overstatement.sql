WITH wide AS (
    SELECT seller_id, count(*) AS wide_rows,
           coalesce(sum(quantity * cents(sale_price)), 0)::BIGINT AS wide_cents
    FROM products
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
),
held AS (
    SELECT seller_id, count(*) AS n, sum(amount)::BIGINT AS amount FROM current_items GROUP BY ALL
)
SELECT wide.*, coalesce(n, 0) AS current_rows, coalesce(amount, 0) AS current_cents,
       wide_cents - current_cents AS difference_cents
FROM wide
LEFT JOIN held USING (seller_id)

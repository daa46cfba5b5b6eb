WITH sold AS (
    SELECT variant_id, seller_id, sum(quantity)::BIGINT AS units,
           sum(quantity * cents(sale_price)) AS charged, sum(quantity * cents(list_price)) AS listed
    FROM current_items
    WHERE NOT canceled AND variant_id IS NOT NULL AND seller_id IS NOT NULL
      AND quantity > 0 AND cents(sale_price) > 0 AND cents(list_price) > 0
    GROUP BY ALL
)
SELECT variant_id, seller_id, units, charged / units AS mean_price_cents,
       charged / listed AS list_ratio,
       (charged / units) / (sum(charged) OVER market / sum(units) OVER market) AS price_index,
       count(*) OVER market AS seller_count
FROM sold
WINDOW market AS (PARTITION BY variant_id)

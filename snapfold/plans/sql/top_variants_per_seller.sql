WITH monthly AS (
    SELECT seller_id, date_trunc('month', created_time)::DATE AS order_month, variant_id,
           coalesce(sum(quantity), 0)::BIGINT AS units, sum(amount)::BIGINT AS revenue_cents
    FROM current_items
    WHERE NOT canceled AND created_time IS NOT NULL AND seller_id IS NOT NULL
      AND variant_id IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, order_month,
       row_number() OVER (
           PARTITION BY seller_id, order_month ORDER BY revenue_cents DESC, variant_id
       )::INTEGER AS variant_rank,
       variant_id, units, revenue_cents
FROM monthly
QUALIFY variant_rank <= 5

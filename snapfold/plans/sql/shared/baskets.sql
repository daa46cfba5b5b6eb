-- The variants of each order that is not cancelled.
SELECT DISTINCT order_id, variant_id
FROM current_items
WHERE NOT canceled AND variant_id IS NOT NULL

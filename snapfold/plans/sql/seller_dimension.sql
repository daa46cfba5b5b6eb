SELECT seller_id,
       first(seller_name ORDER BY updated_time DESC NULLS LAST, seller_name DESC)
           FILTER (seller_name IS NOT NULL) AS seller_name,
       count(DISTINCT seller_name) AS name_count, count(DISTINCT seller_sku) AS sku_count,
       count(DISTINCT variant_id) AS variant_count,
       min(updated_time) AS first_seen, max(updated_time) AS last_seen
FROM all_items
WHERE seller_id IS NOT NULL
GROUP BY seller_id

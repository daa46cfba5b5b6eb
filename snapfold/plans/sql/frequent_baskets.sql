WITH RECURSIVE held (order_id, members, order_count) AS (
    SELECT order_id, [variant_id], 0::BIGINT FROM baskets
    UNION ALL
    SELECT order_id, list_append(members, variant_id),
           count(*) OVER (PARTITION BY members, variant_id) AS n
    FROM held
    JOIN baskets USING (order_id)
    WHERE variant_id > members[-1] AND len(members) < 4
    QUALIFY n >= 5
)
SELECT DISTINCT members[1] AS variant_1, members[2] AS variant_2, members[3] AS variant_3,
       members[4] AS variant_4, len(members)::INTEGER AS set_size, order_count
FROM held
WHERE len(members) > 1

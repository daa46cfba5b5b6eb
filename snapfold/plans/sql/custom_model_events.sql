SELECT user_id, event_id, ts, event_type, value, props,
       count(DISTINCT event_id) OVER (PARTITION BY user_id) AS event_count,
       DATE '2024-07-15' AS processing_date
FROM events
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, event_type DESC NULLS LAST,
             value DESC NULLS LAST, props DESC NULLS LAST
) = 1

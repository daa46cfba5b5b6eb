-- Each order after the increment. A full tie goes to the stored row.
SELECT *
FROM (
    SELECT *, true AS is_stored FROM latest
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM updates
)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_time DESC NULLS LAST, shipment_count DESC, snapshot_id DESC, is_stored DESC
) = 1

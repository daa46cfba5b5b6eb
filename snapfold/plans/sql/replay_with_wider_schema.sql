WITH parcels AS (
    SELECT order_id, shipment ->> 'cod_venr' AS seller_id,
           shipment ->> '$.objt_des_stat_rtmt.dat_envo_rtmt' AS dispatched_at
    FROM (
        SELECT order_id, unnest(json_extract(doc, '$.list_envo[*]')) AS shipment
        FROM accepted_documents
        WHERE is_file
    )
)
SELECT order_id, seller_id,
       min(instant(dispatched_at)) AS first_dispatch, max(instant(dispatched_at)) AS last_dispatch
FROM parcels
WHERE seller_id IS NOT NULL
GROUP BY ALL

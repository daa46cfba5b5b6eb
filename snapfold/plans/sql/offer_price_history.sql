WITH in_force AS (
    SELECT offer_id, instant(updated_at) AS valid_from,
           cents(list_price) AS list_cents, cents(sale_price) AS sale_cents
    FROM offer_snapshots
    WHERE offer_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY offer_id, valid_from ORDER BY snapshot_id DESC) = 1
),
changes AS (
    SELECT *
    FROM in_force
    QUALIFY [list_cents, sale_cents] IS DISTINCT FROM
        lag([list_cents, sale_cents]) OVER (PARTITION BY offer_id ORDER BY valid_from)
)
SELECT offer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY offer_id ORDER BY valid_from) AS valid_to,
       list_cents, sale_cents
FROM changes

-- Each order as it is now.
SELECT *, order_status IS NOT DISTINCT FROM 'CANCELED' AS canceled
FROM versions
WHERE version = 1

-- The versions with a valid time; step rises with time.
SELECT *, -version AS step
FROM versions
WHERE updated_time IS NOT NULL

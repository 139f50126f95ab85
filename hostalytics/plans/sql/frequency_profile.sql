-- Count and share of every value of the categorical booking columns.
WITH l AS (SELECT 'status' AS column_name, status AS value FROM bookings
           UNION ALL SELECT 'shift', shift FROM bookings UNION ALL SELECT 'origin', origin FROM bookings
           UNION ALL SELECT 'zone', zone FROM bookings UNION ALL SELECT 'reservation_type', reservation_type FROM bookings),
g AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n, n::DOUBLE / sum(n) OVER (PARTITION BY column_name) AS share FROM g

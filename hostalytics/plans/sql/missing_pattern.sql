-- Correlation of the null indicators of every ordered pair of partly-null bookings columns.
WITH ind AS (SELECT * FROM (UNPIVOT (SELECT row_number() OVER () AS rid, CAST(COLUMNS(*) IS NULL AS INTEGER) FROM bookings)
             ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE v)),
partly AS (SELECT col FROM ind GROUP BY col HAVING sum(v) > 0 AND sum(v) < count(*)),
p AS (SELECT i.* FROM ind i JOIN partly USING (col))
SELECT a.col AS col_a, b.col AS col_b, corr(a.v, b.v) AS corr
FROM p a JOIN p b ON a.rid = b.rid AND a.col <> b.col GROUP BY 1, 2

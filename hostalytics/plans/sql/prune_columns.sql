-- Null share and distinct count per bookings column, with the drop rule at 70 percent.
WITH nn AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM bookings) ON COLUMNS(*) INTO NAME column_name VALUE nonnull),
nd AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM bookings) ON COLUMNS(*) INTO NAME column_name VALUE n_distinct),
tot AS (SELECT count(*) AS n FROM bookings),
j AS (SELECT nn.column_name, 100.0 * (tot.n - nn.nonnull) / tot.n AS null_pct, nd.n_distinct FROM nn JOIN nd USING (column_name), tot)
SELECT column_name, null_pct, n_distinct, null_pct > 70 OR n_distinct <= 1 AS "drop",
       CASE WHEN n_distinct = 0 THEN 'all_null' WHEN n_distinct = 1 THEN 'constant' WHEN null_pct > 70 THEN 'sparse' END AS reason
FROM j

-- Department totals and shares per venue, and the top six departments by report period.
WITH s AS (SELECT DISTINCT * FROM article_sales),
c AS (SELECT venue_id, report_start, report_end, article_code, units,
             CASE WHEN coalesce(amount <= 0 AND units > 0, false) THEN 0.0 ELSE amount END AS amount,
             department_code, department_name,
             CASE WHEN department_code IS NOT NULL AND department_code NOT IN (98, 99) THEN struct_pack(c := department_code, n := department_name) END AS real
      FROM s),
w AS (SELECT *,
        last_value(real IGNORE NULLS) OVER (PARTITION BY venue_id, article_code ORDER BY report_start
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prev,
        first_value(real IGNORE NULLS) OVER (PARTITION BY venue_id, article_code ORDER BY report_start
            RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
      FROM c),
resolved AS (SELECT venue_id, report_start, article_code, units, amount,
        coalesce(CASE WHEN department_code = 99 THEN coalesce(nxt, prev) WHEN department_code = 98 THEN coalesce(prev, nxt) END.c, department_code) AS department_code,
        CASE WHEN (CASE WHEN department_code = 99 THEN coalesce(nxt, prev) WHEN department_code = 98 THEN coalesce(prev, nxt) END) IS NOT NULL
             THEN (CASE WHEN department_code = 99 THEN coalesce(nxt, prev) ELSE coalesce(prev, nxt) END).n ELSE department_name END AS department_name,
        coalesce(department_code = 98, false) AS was_suggestion
      FROM w),
tot AS (SELECT venue_id, department_code, sum(units) AS units, sum(amount) AS amount FROM resolved GROUP BY 1, 2),
tot2 AS (SELECT *, amount / sum(amount) OVER (PARTITION BY venue_id) AS share,
                row_number() OVER (PARTITION BY venue_id ORDER BY amount DESC, department_code) AS r FROM tot),
per AS (SELECT venue_id, report_start, department_code, sum(units) AS units, sum(amount) AS amount FROM resolved GROUP BY 1, 2, 3),
per2 AS (SELECT *, amount / sum(amount) OVER (PARTITION BY venue_id, report_start) AS share FROM per)
SELECT 'total' AS kind, venue_id, department_code, CAST(NULL AS DATE) AS report_start, units, amount, share FROM tot2
UNION ALL
SELECT 'period', p.venue_id, p.department_code, p.report_start, p.units, p.amount, p.share
FROM per2 p WHERE EXISTS (SELECT 1 FROM tot2 t WHERE t.venue_id = p.venue_id AND t.department_code IS NOT DISTINCT FROM p.department_code AND t.r <= 6)

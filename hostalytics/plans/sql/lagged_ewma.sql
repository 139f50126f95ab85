-- Lag one and the lagged EWMA (weight 0.5 per step back, nulls skipped but aged) of each article's units.
WITH s AS (SELECT DISTINCT * FROM article_sales),
sales AS (SELECT venue_id, report_start, report_end, article_code,
                 units, CASE WHEN coalesce(amount <= 0 AND units > 0, false) THEN 0.0 ELSE amount END AS amount FROM s),
periods AS (SELECT venue_id, report_start, report_end,
                   CAST(row_number() OVER (PARTITION BY venue_id ORDER BY report_start, report_end) - 1 AS INTEGER) AS period_index
            FROM (SELECT DISTINCT venue_id, report_start, report_end FROM article_sales)),
arts AS (SELECT DISTINCT venue_id, article_code FROM sales WHERE article_code IS NOT NULL),
cells AS (SELECT s.venue_id, article_code, period_index, sum(units) AS u, sum(amount) AS a
          FROM sales s JOIN periods p USING (venue_id, report_start, report_end)
          WHERE article_code IS NOT NULL GROUP BY 1, 2, 3),
panel AS (SELECT a.venue_id, a.article_code, p.period_index, p.report_start, coalesce(c.u, 0.0) AS units,
                 coalesce(c.a, 0.0) AS amount,
                 CASE WHEN coalesce(c.u, 0.0) <> 0 THEN coalesce(c.a, 0.0) / coalesce(c.u, 0.0) END AS unit_price
          FROM arts a JOIN periods p USING (venue_id)
          LEFT JOIN cells c ON c.venue_id = a.venue_id AND c.article_code = a.article_code AND c.period_index = p.period_index)
, h AS (SELECT venue_id, article_code, period_index, units,
              lag(units) OVER (PARTITION BY venue_id, article_code ORDER BY period_index) AS lag_1,
              list(units) OVER (PARTITION BY venue_id, article_code ORDER BY period_index
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM panel)
SELECT venue_id, article_code, period_index, units, lag_1,
       CASE WHEN len(prev) > 0 THEN
         list_sum(list_transform(generate_series(1, len(prev)), lambda i: power(0.5, len(prev) - i) * prev[i]))
         / list_sum(list_transform(generate_series(1, len(prev)), lambda i: power(0.5, len(prev) - i))) END AS ewma
FROM h

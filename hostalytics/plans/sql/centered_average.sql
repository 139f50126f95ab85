-- Centered moving averages of daily revenue (7 open days) and article units (4 periods).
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
          LEFT JOIN cells c ON c.venue_id = a.venue_id AND c.article_code = a.article_code AND c.period_index = p.period_index),
t0 AS (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id ORDER BY report_generated_on DESC, source_file DESC,
              ticket_date DESC, document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn FROM till_tickets),
d AS (SELECT venue_id, ticket_date, sum(CAST(document_total AS DECIMAL(18,4)))::DECIMAL(18,2)::DOUBLE AS r
      FROM t0 WHERE rn = 1 AND document_total IS NOT NULL GROUP BY 1, 2)
SELECT 'daily' AS kind, venue_id, CAST(NULL AS BIGINT) AS entity,
       CAST(row_number() OVER (PARTITION BY venue_id ORDER BY ticket_date) - 1 AS INTEGER) AS position,
       CASE WHEN count(r) OVER w7 = 7 THEN avg(r) OVER w7 END AS value
FROM d WINDOW w7 AS (PARTITION BY venue_id ORDER BY ticket_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
UNION ALL
SELECT 'weekly', venue_id, article_code, period_index, CASE WHEN count(units) OVER w4 = 4 THEN avg(units) OVER w4 END
FROM panel WINDOW w4 AS (PARTITION BY venue_id, article_code ORDER BY period_index ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)

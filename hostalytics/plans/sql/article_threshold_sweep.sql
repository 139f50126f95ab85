-- Articles that each venue would keep at several activity thresholds, and the part of its sales that they cover.
WITH s AS (SELECT DISTINCT * FROM article_sales),
sales AS (SELECT venue_id, report_start, report_end, article_code,
                 units, CASE WHEN coalesce(amount <= 0 AND units > 0, false) THEN 0.0 ELSE amount END AS amount FROM s),
periods AS (SELECT venue_id, report_start, report_end,
                   CAST(row_number() OVER (PARTITION BY venue_id ORDER BY report_start, report_end) - 1 AS INTEGER) AS period_index
            FROM (SELECT DISTINCT venue_id, report_start, report_end FROM article_sales)),
cells AS (SELECT s.venue_id, article_code, period_index, sum(units) AS u, sum(amount) AS a
          FROM sales s JOIN periods p USING (venue_id, report_start, report_end)
          WHERE article_code IS NOT NULL GROUP BY 1, 2, 3),
np AS (SELECT venue_id, count(*) AS np FROM periods GROUP BY 1),
g AS (SELECT venue_id, article_code, count(*) FILTER (WHERE u > 0) AS act, sum(a) AS a, sum(u) AS u FROM cells GROUP BY 1, 2),
t AS (SELECT g.*, np.np, sum(a) OVER (PARTITION BY venue_id) AS ta, sum(u) OVER (PARTITION BY venue_id) AS tu
      FROM g JOIN np USING (venue_id))
SELECT venue_id, CAST(threshold AS INTEGER) AS threshold, count(*) FILTER (WHERE 100.0 * act / np >= threshold) AS n_articles,
       CASE WHEN max(ta) <> 0 THEN coalesce(sum(a) FILTER (WHERE 100.0 * act / np >= threshold), 0) / max(ta) END AS amount_share,
       CASE WHEN max(tu) <> 0 THEN coalesce(sum(u) FILTER (WHERE 100.0 * act / np >= threshold), 0) / max(tu) END AS units_share
FROM t, unnest([50, 60, 70, 80, 90, 95]) AS steps(threshold)
GROUP BY 1, 2

-- History of observed cells in true periods: lags, prior windows and expanding statistics.
WITH s AS (SELECT DISTINCT * FROM article_sales),
periods AS (SELECT venue_id, report_start, report_end,
                   CAST(row_number() OVER (PARTITION BY venue_id ORDER BY report_start, report_end) - 1 AS INTEGER) AS period_index
            FROM (SELECT DISTINCT venue_id, report_start, report_end FROM article_sales)),
obs AS (SELECT s.venue_id, article_code, period_index, sum(units) AS units,
               max(struct_pack(period_index, article_name, department_code)) AS m
        FROM s JOIN periods USING (venue_id, report_start, report_end) WHERE article_code IS NOT NULL GROUP BY 1, 2, 3),
arts AS (SELECT venue_id, article_code, max(m) AS m, count(*) AS n_obs FROM obs GROUP BY 1, 2),
np AS (SELECT venue_id, count(*) AS np FROM periods GROUP BY 1),
sparse AS (SELECT a.venue_id, a.article_code, p.period_index, o.units, o.units IS NOT NULL AS target_observed,
                  a.m.article_name AS article_name, a.m.department_code AS department_code, a.n_obs::DOUBLE / np.np AS density
           FROM arts a JOIN periods p USING (venue_id) JOIN np USING (venue_id)
           LEFT JOIN obs o ON o.venue_id = a.venue_id AND o.article_code = a.article_code AND o.period_index = p.period_index)
SELECT o.venue_id, o.article_code, o.period_index, o.units,
  (SELECT h.units FROM obs h WHERE h.venue_id = o.venue_id AND h.article_code = o.article_code AND h.period_index = o.period_index - 1) AS lag_1,
  (SELECT h.units FROM obs h WHERE h.venue_id = o.venue_id AND h.article_code = o.article_code AND h.period_index = o.period_index - 2) AS lag_2,
  (SELECT h.units FROM obs h WHERE h.venue_id = o.venue_id AND h.article_code = o.article_code AND h.period_index = o.period_index - 4) AS lag_4,
  (SELECT h.units FROM obs h WHERE h.venue_id = o.venue_id AND h.article_code = o.article_code AND h.period_index = o.period_index - 8) AS lag_8,
  avg(units) OVER (PARTITION BY o.venue_id, o.article_code ORDER BY o.period_index RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING) AS mean_4,
  count(units) OVER (PARTITION BY o.venue_id, o.article_code ORDER BY o.period_index RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING) AS count_4,
  avg(units) OVER (PARTITION BY o.venue_id, o.article_code ORDER BY o.period_index RANGE BETWEEN 8 PRECEDING AND 1 PRECEDING) AS mean_8,
  count(units) OVER (PARTITION BY o.venue_id, o.article_code ORDER BY o.period_index RANGE BETWEEN 8 PRECEDING AND 1 PRECEDING) AS count_8,
  avg(units) OVER (PARTITION BY o.venue_id, o.article_code ORDER BY o.period_index RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean,
  count(units) OVER (PARTITION BY o.venue_id, o.article_code ORDER BY o.period_index RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_obs
FROM obs o

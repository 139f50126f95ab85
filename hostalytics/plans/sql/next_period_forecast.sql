-- Articles seen in the last four periods, ranked by the mean of their observed periods.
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
           LEFT JOIN obs o ON o.venue_id = a.venue_id AND o.article_code = a.article_code AND o.period_index = p.period_index),
last AS (SELECT venue_id, max(period_index) AS li FROM periods GROUP BY 1),
g AS (SELECT o.venue_id, o.article_code, greatest(avg(units), 0.0) AS forecast, max(o.period_index) AS seen, any_value(li) AS li
      FROM obs o JOIN last USING (venue_id) GROUP BY 1, 2)
SELECT venue_id, article_code, forecast, CAST(round_even(forecast, 0) AS BIGINT) AS forecast_rounded,
       CAST(row_number() OVER (PARTITION BY venue_id ORDER BY forecast DESC, article_code) AS INTEGER) AS rank
FROM g WHERE seen > li - 4

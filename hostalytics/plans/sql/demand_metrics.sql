-- Pooled WAPE, bias, MAE, RMSE and top-k overlap of each backtest model.
WITH s AS (SELECT DISTINCT * FROM article_sales),
periods AS (SELECT venue_id, report_start, report_end,
                   CAST(row_number() OVER (PARTITION BY venue_id ORDER BY report_start, report_end) - 1 AS INTEGER) AS period_index
            FROM (SELECT DISTINCT venue_id, report_start, report_end FROM article_sales)),
obs AS (SELECT s.venue_id, article_code, period_index, sum(units) AS units,
               max(struct_pack(period_index, article_name, department_code)) AS m
        FROM s JOIN periods USING (venue_id, report_start, report_end) WHERE article_code IS NOT NULL GROUP BY 1, 2, 3),
arts AS (SELECT venue_id, article_code, max(m) AS m, count(*) AS n_obs FROM obs GROUP BY 1, 2),
np AS (SELECT venue_id, count(*) AS np FROM periods GROUP BY 1),
fp AS (SELECT venue_id, CAST(row_number() OVER (PARTITION BY venue_id ORDER BY report_start, report_end) - 1 AS INTEGER) AS period_index,
              count(*) OVER (PARTITION BY venue_id) - 6 AS q
       FROM (SELECT DISTINCT venue_id, report_start, report_end FROM article_sales)),
origin AS (SELECT DISTINCT venue_id, fold, q - 16 + 4 * (fold - 1) AS s, q - 13 + 4 * (fold - 1) AS e
           FROM fp CROSS JOIN range(1, 5) t(fold) WHERE q >= 17),
hist AS (SELECT o.venue_id, o.article_code, o.period_index, o.units, g.fold, g.s FROM obs o JOIN origin g ON g.venue_id = o.venue_id
         WHERE o.period_index < g.s),
st AS (SELECT venue_id, fold, article_code, max(units) FILTER (WHERE period_index = s - 1) AS lag_1,
              avg(units) FILTER (WHERE period_index >= s - 4) AS rolling_4, avg(units) AS expanding_mean,
              sum(power(0.5, s - 1 - period_index) * units) / sum(power(0.5, s - 1 - period_index)) AS ewma
       FROM hist GROUP BY 1, 2, 3),
med AS (SELECT venue_id, fold, median(units) AS m FROM hist GROUP BY 1, 2),
val AS (SELECT o.venue_id, g.fold, o.article_code, o.period_index, o.units FROM obs o JOIN origin g ON g.venue_id = o.venue_id
        AND o.period_index BETWEEN g.s AND g.e),
j AS (SELECT v.*, st.lag_1, st.rolling_4, st.expanding_mean, st.ewma, med.m FROM val v
      LEFT JOIN st USING (venue_id, fold, article_code) LEFT JOIN med USING (venue_id, fold)),
preds AS (SELECT venue_id, CAST(fold AS INTEGER) AS fold, article_code, period_index, 'lag_1' AS model, units AS y_true,
                 greatest(coalesce(lag_1, m, 0.0), 0.0) AS y_pred FROM j
          UNION ALL SELECT venue_id, fold, article_code, period_index, 'rolling_4', units, greatest(coalesce(rolling_4, m, 0.0), 0.0) FROM j
          UNION ALL SELECT venue_id, fold, article_code, period_index, 'expanding_mean', units, greatest(coalesce(expanding_mean, m, 0.0), 0.0) FROM j
          UNION ALL SELECT venue_id, fold, article_code, period_index, 'ewma', units, greatest(coalesce(ewma, m, 0.0), 0.0) FROM j),
dm AS (SELECT model, count(*) AS n,
              CASE WHEN sum(abs(y_true)) <> 0 THEN sum(abs(y_pred - y_true)) / sum(abs(y_true)) END AS wape,
              CASE WHEN sum(y_true) <> 0 THEN sum(y_pred - y_true) / sum(y_true) END AS bias,
              avg(abs(y_pred - y_true)) AS mae, sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse FROM preds GROUP BY 1),
rk AS (SELECT *, row_number() OVER (PARTITION BY model, venue_id, fold, period_index ORDER BY y_true DESC, article_code) AS ry,
              row_number() OVER (PARTITION BY model, venue_id, fold, period_index ORDER BY y_pred DESC, article_code) AS rp,
              least(count(*) OVER (PARTITION BY model, venue_id, fold, period_index), 20) AS k FROM preds),
ov AS (SELECT model, avg(o) AS topk_overlap FROM (SELECT model, venue_id, fold, period_index,
              count(*) FILTER (WHERE ry <= k AND rp <= k)::DOUBLE / any_value(k) AS o FROM rk GROUP BY 1, 2, 3, 4) GROUP BY 1),
metrics AS (SELECT dm.*, ov.topk_overlap FROM dm LEFT JOIN ov USING (model))
SELECT * FROM metrics

-- Four expanding-window folds of four periods before each venue's six holdout periods.
WITH p AS (SELECT venue_id, CAST(row_number() OVER (PARTITION BY venue_id ORDER BY report_start, report_end) - 1 AS INTEGER) AS period_index,
                  count(*) OVER (PARTITION BY venue_id) - 6 AS q
           FROM (SELECT DISTINCT venue_id, report_start, report_end FROM article_sales)),
f AS (SELECT p.*, fold, q - 16 + 4 * (fold - 1) AS vs FROM p CROSS JOIN range(1, 5) t(fold) WHERE q >= 17)
SELECT venue_id, CAST(fold AS INTEGER) AS fold, period_index,
       CASE WHEN period_index < vs THEN 'train' ELSE 'valid' END AS role
FROM f WHERE period_index <= vs + 3

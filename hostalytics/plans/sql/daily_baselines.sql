-- Naive revenue forecasts of each venue's test days.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
d AS (SELECT venue_id, ticket_date AS date, sum(CAST(document_total AS DECIMAL(18,4)))::DOUBLE AS y FROM tickets GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY date) - 1 AS i, count(*) OVER (PARTITION BY venue_id) AS n,
             lag(y) OVER (PARTITION BY venue_id ORDER BY date) AS previous_day FROM d),
s AS (SELECT *, CASE WHEN i < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM r),
wm AS (SELECT venue_id, isodow(date) AS wd, avg(y) AS weekday_mean FROM s WHERE split = 'train' GROUP BY 1, 2),
tm AS (SELECT venue_id, avg(y) AS train_mean FROM s WHERE split = 'train' GROUP BY 1),
t AS (SELECT s.venue_id, s.date, s.y, s.previous_day, w.y AS same_day_last_week, wm.weekday_mean, tm.train_mean
      FROM s LEFT JOIN d w ON w.venue_id = s.venue_id AND w.date = s.date - 7
      LEFT JOIN wm ON wm.venue_id = s.venue_id AND wm.wd = isodow(s.date) LEFT JOIN tm ON tm.venue_id = s.venue_id
      WHERE s.split = 'test'),
l AS (SELECT venue_id, date, 'previous_day' AS model, y AS actual, previous_day AS prediction FROM t
      UNION ALL SELECT venue_id, date, 'same_day_last_week', y, same_day_last_week FROM t
      UNION ALL SELECT venue_id, date, 'weekday_mean', y, weekday_mean FROM t
      UNION ALL SELECT venue_id, date, 'train_mean', y, train_mean FROM t)
SELECT * FROM l WHERE prediction IS NOT NULL

-- Holiday, weekend and event context of each sales report period.
WITH p AS (SELECT DISTINCT venue_id, report_start, report_end FROM article_sales),
pd AS (SELECT venue_id, report_start, report_end, CAST(unnest(generate_series(report_start, report_end, INTERVAL 1 DAY)) AS DATE) AS date FROM p),
h AS (SELECT DISTINCT holiday_date FROM holidays WHERE is_holiday = 1),
e AS (SELECT venue_id, event_id, suggested_intensity AS intensity, start_date, coalesce(end_date, start_date) AS end_date FROM local_events
      WHERE start_date <= coalesce(end_date, start_date)),
ed AS (SELECT venue_id, event_id, intensity, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date FROM e),
perday AS (SELECT venue_id, date, count(*) AS n, arg_max(intensity, struct_pack(a := abs(intensity), b := intensity))
                  FILTER (WHERE intensity IS NOT NULL) AS it FROM ed GROUP BY 1, 2),
d AS (SELECT pd.*, pd.date IN (SELECT holiday_date FROM h) AS hol, perday.n, perday.it FROM pd LEFT JOIN perday USING (venue_id, date)),
ne AS (SELECT pd.venue_id, pd.report_start, pd.report_end, count(DISTINCT ed.event_id) AS n_events
       FROM pd JOIN ed USING (venue_id, date) GROUP BY 1, 2, 3)
SELECT d.venue_id, d.report_start, d.report_end, CAST(count(*) AS INTEGER) AS n_days, CAST(count(*) FILTER (WHERE hol) AS INTEGER) AS holiday_days,
       CAST(count(*) FILTER (WHERE isodow(date) >= 6) AS INTEGER) AS weekend_days, CAST(count(n) AS INTEGER) AS event_days,
       coalesce(any_value(ne.n_events), 0) AS n_events, avg(coalesce(n, 0)) AS mean_daily_events, max(coalesce(n, 0)) AS max_daily_events,
       avg(it) AS mean_intensity, max(it) AS max_intensity, CAST(weekofyear(d.report_start) AS INTEGER) AS iso_week,
       CAST(quarter(d.report_start) AS INTEGER) AS quarter, CAST(month(d.report_start) AS INTEGER) AS month,
       sin(2 * pi() * weekofyear(d.report_start) / 52) AS week_sin, cos(2 * pi() * weekofyear(d.report_start) / 52) AS week_cos
FROM d LEFT JOIN ne USING (venue_id, report_start, report_end) GROUP BY d.venue_id, d.report_start, d.report_end

-- Daily revenue by right-closed rain bins and by pooled temperature quartile bins.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
bk AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
      ORDER BY created_date DESC NULLS LAST, created_time DESC NULLS LAST, source_file ASC NULLS LAST,
               reservation_date ASC NULLS LAST, reservation_time ASC NULLS LAST,
               status ASC NULLS LAST, people ASC NULLS LAST, origin ASC NULLS LAST, zone ASC NULLS LAST,
               table_code ASC NULLS LAST, shift ASC NULLS LAST) AS rn FROM bookings)
  WHERE rn = 1 AND reservation_date <= (SELECT max(ticket_date) FROM till_tickets)
),
sb AS (
  SELECT *, CASE WHEN status IN ('Sentada', 'Llegada', 'Cuenta solicitada', 'Confirmada', 'Reconfirmada') THEN 'completada'
                 WHEN status IN ('Cancelado por el cliente', 'Cancelado por el restaurante') THEN 'cancelada'
                 WHEN status = 'No show' THEN 'no_show'
                 WHEN status IN ('Pendiente', 'A revisar') THEN 'pendiente'
                 WHEN status = 'Liberada' THEN 'liberada' END AS status_group,
            CASE WHEN origin = 'app-movil' THEN 'appmovil' ELSE origin END AS origin_u
  FROM bk
),
blocks AS (
  SELECT source_file, count(*) FILTER (WHERE starts_with(line, 'time')) AS n_blocks,
         max(line_no) FILTER (WHERE starts_with(line, 'time')) AS h2
  FROM weather_lines GROUP BY 1
),
wl AS (SELECT w.venue_id, w.source_file, string_split(line, ',') AS f FROM weather_lines w JOIN blocks b USING (source_file)
       WHERE b.n_blocks = 2 AND trim(line) <> '' AND line_no > h2),
wd0 AS (SELECT venue_id, source_file, TRY_CAST(trim(f[1]) AS DATE) AS date,
               TRY_CAST(nullif(trim(f[2]), '') AS DOUBLE) AS temperature_mean, TRY_CAST(nullif(trim(f[3]), '') AS DOUBLE) AS temperature_max,
               TRY_CAST(nullif(trim(f[4]), '') AS DOUBLE) AS temperature_min, TRY_CAST(nullif(trim(f[5]), '') AS DOUBLE) AS precipitation_mm,
               TRY_CAST(nullif(trim(f[9]), '') AS DOUBLE) / 3600.0 AS sunshine_h
        FROM wl),
wd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, date ORDER BY source_file DESC) AS rn FROM wd0
       WHERE date IS NOT NULL) WHERE rn = 1),
ev0 AS (SELECT venue_id, event_id, event_name, suggested_intensity AS intensity, start_date, coalesce(end_date, start_date) AS end_date
           FROM local_events WHERE NOT coalesce(category IN ('obras'), false) AND suggested_intensity IS NOT NULL
             AND start_date <= coalesce(end_date, start_date)),
evd AS (SELECT venue_id, event_id, event_name, intensity, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date FROM ev0),
ev AS (SELECT venue_id, date, event_name, intensity FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, date
       ORDER BY abs(intensity) DESC, intensity DESC, event_id) AS rn FROM evd) WHERE rn = 1),
hn AS (SELECT holiday_date, arg_min(holiday_name, level) AS holiday_name FROM holidays WHERE is_holiday = 1 GROUP BY 1),
day AS (SELECT venue_id, ticket_date AS date, sum(CAST(document_total AS DECIMAL(18,4)))::DOUBLE AS revenue, count(*) AS n_tickets,
               avg(document_total) AS avg_ticket, median(document_total) AS median_ticket FROM tickets GROUP BY 1, 2),
bc AS (SELECT venue_id, reservation_date AS date, count(*) FILTER (WHERE status_group = 'completada') AS n_completed,
              count(*) FILTER (WHERE status_group = 'cancelada') AS n_cancelled, count(*) FILTER (WHERE status_group = 'no_show') AS n_no_show,
              count(*) FILTER (WHERE status_group = 'liberada') AS n_released,
              coalesce(sum(people) FILTER (WHERE status_group = 'completada'), 0) AS covers_completed FROM sb GROUP BY 1, 2),
m0 AS (SELECT d.*, coalesce(bc.n_completed, 0) AS n_completed, coalesce(bc.n_cancelled, 0) AS n_cancelled,
              coalesce(bc.n_no_show, 0) AS n_no_show, coalesce(bc.n_released, 0) AS n_released,
              coalesce(bc.covers_completed, 0) AS covers_completed,
              coalesce(bc.n_completed, 0) + coalesce(bc.n_cancelled, 0) + coalesce(bc.n_no_show, 0) AS resolved,
              wd.temperature_mean, wd.precipitation_mm, wd.sunshine_h, coalesce(hn.holiday_name, 'sin_festivo') AS holiday_name,
              coalesce(ev.event_name, 'sin_evento') AS event_name, coalesce(ev.intensity, 0) AS event_intensity
       FROM day d LEFT JOIN bc USING (venue_id, date) LEFT JOIN wd USING (venue_id, date)
       LEFT JOIN hn ON hn.holiday_date = d.date LEFT JOIN ev USING (venue_id, date)),
master AS (SELECT venue_id, date, revenue, n_tickets, avg_ticket, median_ticket, n_completed, n_cancelled, n_no_show, n_released,
              covers_completed, resolved,
              CASE WHEN resolved > 0 THEN round(100.0 * n_no_show / resolved, 2) ELSE 0.0 END AS no_show_rate,
              CASE WHEN resolved > 0 THEN round(100.0 * n_cancelled / resolved, 2) ELSE 0.0 END AS cancel_rate,
              CASE WHEN resolved > 0 THEN round(100.0 * n_released / resolved, 2) ELSE 0.0 END AS released_rate,
              temperature_mean, precipitation_mm, sunshine_h, holiday_name, event_name, event_intensity,
              isodow(date) IN (5, 6) AS is_weekend, isodow(date) = 1 AS is_monday FROM m0),
q AS (SELECT quantile_cont(temperature_mean, 0.25) AS q1, quantile_cont(temperature_mean, 0.5) AS q2,
             quantile_cont(temperature_mean, 0.75) AS q3 FROM master WHERE temperature_mean IS NOT NULL),
l AS (SELECT 'rain' AS variable, CASE WHEN precipitation_mm <= 0 THEN '0' WHEN precipitation_mm <= 1 THEN '(0,1]'
                                      WHEN precipitation_mm <= 5 THEN '(1,5]' ELSE '>5' END AS bin, revenue
      FROM master WHERE precipitation_mm IS NOT NULL
      UNION ALL
      SELECT 'temperature', CASE WHEN temperature_mean <= q1 THEN 'q1' WHEN temperature_mean <= q2 THEN 'q2'
                                 WHEN temperature_mean <= q3 THEN 'q3' ELSE 'q4' END, revenue
      FROM master, q WHERE temperature_mean IS NOT NULL)
SELECT variable, bin, count(*) AS n, avg(revenue) AS mean, median(revenue) AS median, stddev_samp(revenue) AS std,
       stddev_samp(revenue) / sqrt(count(*)) AS se
FROM l GROUP BY 1, 2

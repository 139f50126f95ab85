-- Date ranges of tickets, bookings and weather per venue, with active days lacking context.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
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
d AS (SELECT DISTINCT venue_id, ticket_date AS date FROM tickets),
h AS (SELECT DISTINCT holiday_date FROM holidays WHERE is_holiday = 1)
SELECT t.venue_id, t.first_ticket, t.last_ticket, b.first_booking, b.last_booking, w.first_weather, w.last_weather, t.active_days,
       (SELECT count(*) FROM d WHERE d.venue_id = t.venue_id AND NOT EXISTS
          (SELECT 1 FROM wd WHERE wd.venue_id = d.venue_id AND wd.date = d.date)) AS active_without_weather,
       (SELECT count(*) FROM d WHERE d.venue_id = t.venue_id AND d.date IN (SELECT holiday_date FROM h)) AS active_holidays
FROM (SELECT venue_id, min(date) AS first_ticket, max(date) AS last_ticket, count(*) AS active_days FROM d GROUP BY 1) t
LEFT JOIN (SELECT venue_id, min(reservation_date) AS first_booking, max(reservation_date) AS last_booking FROM bookings GROUP BY 1) b USING (venue_id)
LEFT JOIN (SELECT venue_id, min(date) AS first_weather, max(date) AS last_weather FROM wd GROUP BY 1) w USING (venue_id)

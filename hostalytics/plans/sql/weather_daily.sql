-- Typed daily block of every two-block weather file; the greatest file wins a repeated day.
WITH blocks AS (
  SELECT source_file, count(*) FILTER (WHERE starts_with(line, 'time')) AS n_blocks,
         min(line_no) FILTER (WHERE starts_with(line, 'time')) AS h1, max(line_no) FILTER (WHERE starts_with(line, 'time')) AS h2
  FROM weather_lines GROUP BY 1
),
l AS (SELECT w.*, b.h1, b.h2, string_split(line, ',') AS f FROM weather_lines w JOIN blocks b USING (source_file)
      WHERE b.n_blocks = 2 AND trim(line) <> ''),
d AS (SELECT venue_id, source_file, TRY_CAST(trim(f[1]) AS DATE) AS date,
             TRY_CAST(nullif(trim(f[2]), '') AS DOUBLE) AS temperature_mean, TRY_CAST(nullif(trim(f[3]), '') AS DOUBLE) AS temperature_max,
             TRY_CAST(nullif(trim(f[4]), '') AS DOUBLE) AS temperature_min, TRY_CAST(nullif(trim(f[5]), '') AS DOUBLE) AS precipitation_mm,
             TRY_CAST(nullif(trim(f[6]), '') AS DOUBLE) AS rain_mm, TRY_CAST(nullif(trim(f[7]), '') AS DOUBLE) AS precipitation_hours,
             TRY_CAST(nullif(trim(f[8]), '') AS DOUBLE) AS wind_speed_max, TRY_CAST(nullif(trim(f[9]), '') AS DOUBLE) AS sunshine_s
      FROM l WHERE line_no > h2),
r AS (SELECT *, row_number() OVER (PARTITION BY venue_id, date ORDER BY source_file DESC) AS rn FROM d WHERE date IS NOT NULL)
SELECT venue_id, date, temperature_mean, temperature_max, temperature_min, precipitation_mm, rain_mm, precipitation_hours,
       wind_speed_max, sunshine_s, sunshine_s / 3600.0 AS sunshine_h
FROM r WHERE rn = 1

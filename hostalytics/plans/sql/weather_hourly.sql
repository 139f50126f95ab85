-- Typed hourly block of every two-block weather file; the greatest file wins a repeated hour.
WITH blocks AS (
  SELECT source_file, count(*) FILTER (WHERE starts_with(line, 'time')) AS n_blocks,
         min(line_no) FILTER (WHERE starts_with(line, 'time')) AS h1, max(line_no) FILTER (WHERE starts_with(line, 'time')) AS h2
  FROM weather_lines GROUP BY 1
),
l AS (SELECT w.*, b.h1, b.h2, string_split(line, ',') AS f FROM weather_lines w JOIN blocks b USING (source_file)
      WHERE b.n_blocks = 2 AND trim(line) <> ''),
d AS (SELECT venue_id, source_file, TRY_CAST(try_strptime(trim(f[1]), '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS ts,
             TRY_CAST(nullif(trim(f[2]), '') AS DOUBLE) AS temperature_2m,
             CAST(TRY_CAST(nullif(trim(f[3]), '') AS DOUBLE) AS INTEGER) AS weather_code,
             TRY_CAST(nullif(trim(f[4]), '') AS DOUBLE) AS rain_mm
      FROM l WHERE line_no > h1 AND line_no < h2),
r AS (SELECT *, row_number() OVER (PARTITION BY venue_id, ts ORDER BY source_file DESC) AS rn FROM d WHERE ts IS NOT NULL)
SELECT venue_id, ts, temperature_2m, weather_code, rain_mm FROM r WHERE rn = 1

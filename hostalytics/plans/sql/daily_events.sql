-- Events expanded to days; the event with the largest absolute intensity per venue and day.
WITH e AS (SELECT venue_id, event_id, event_name, suggested_intensity AS intensity, start_date,
                  coalesce(end_date, start_date) AS end_date
           FROM local_events
           WHERE NOT coalesce(category IN ('obras'), false) AND suggested_intensity IS NOT NULL
             AND start_date <= coalesce(end_date, start_date)),
d AS (SELECT venue_id, event_id, event_name, intensity,
             CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date FROM e),
r AS (SELECT *, count(*) OVER (PARTITION BY venue_id, date) AS n_events,
             row_number() OVER (PARTITION BY venue_id, date ORDER BY abs(intensity) DESC, intensity DESC, event_id) AS rn
      FROM d)
SELECT venue_id, date, n_events, event_id, event_name, intensity FROM r WHERE rn = 1

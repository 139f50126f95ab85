-- Base-rate, never and channel-rate no-show scores of the test bookings (train before the 0.8 date quantile).
WITH bk AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
      ORDER BY created_date DESC NULLS LAST, created_time DESC NULLS LAST, source_file ASC NULLS LAST,
               reservation_date ASC NULLS LAST, reservation_time ASC NULLS LAST,
               status ASC NULLS LAST, people ASC NULLS LAST, origin ASC NULLS LAST, zone ASC NULLS LAST,
               table_code ASC NULLS LAST, shift ASC NULLS LAST) AS rn FROM bookings)
  WHERE rn = 1 AND reservation_date <= (SELECT max(ticket_date) FROM till_tickets)
),
tt AS (SELECT *,
         CASE WHEN regexp_matches(trim(reservation_time), '^\d{1,2}:\d{2}$') THEN lpad(trim(reservation_time) || ':00', 8, '0')
              WHEN regexp_matches(trim(reservation_time), '^\d{1,2}:\d{2}:\d{2}$') THEN lpad(trim(reservation_time), 8, '0') END AS rt,
         CASE WHEN regexp_matches(trim(created_time), '^\d{1,2}:\d{2}$') THEN lpad(trim(created_time) || ':00', 8, '0')
              WHEN regexp_matches(trim(created_time), '^\d{1,2}:\d{2}:\d{2}$') THEN lpad(trim(created_time), 8, '0') END AS ct
       FROM bk),
sb AS (
  SELECT *, CASE WHEN status IN ('Sentada', 'Llegada', 'Cuenta solicitada', 'Confirmada', 'Reconfirmada') THEN 'completada'
                 WHEN status IN ('Cancelado por el cliente', 'Cancelado por el restaurante') THEN 'cancelada'
                 WHEN status = 'No show' THEN 'no_show'
                 WHEN status IN ('Pendiente', 'A revisar') THEN 'pendiente'
                 WHEN status = 'Liberada' THEN 'liberada' END AS status_group,
            CASE WHEN origin = 'app-movil' THEN 'appmovil' ELSE origin END AS origin_u,
            coalesce(try_strptime(strftime(reservation_date, '%Y-%m-%d') || ' ' || rt, '%Y-%m-%d %H:%M:%S'), CAST(reservation_date AS TIMESTAMP)) AS service_ts,
            coalesce(try_strptime(strftime(created_date, '%Y-%m-%d') || ' ' || ct, '%Y-%m-%d %H:%M:%S'), CAST(created_date AS TIMESTAMP)) AS created_ts
  FROM tt
),
sbl AS (SELECT *, coalesce(origin_u = 'walk in', false) AS is_walk_in,
               epoch(service_ts) / 3600.0 - epoch(created_ts) / 3600.0 AS lh FROM sb),
sbf AS (SELECT *, CASE WHEN is_walk_in AND lh < -2 THEN NULL ELSE lh END AS lead_hours FROM sbl),
u AS (SELECT booking_id, origin_u AS origin, reservation_date, CAST(status_group = 'no_show' AS INTEGER) AS label FROM sbf
      WHERE status_group IN ('completada', 'no_show') AND NOT is_walk_in),
q AS (SELECT quantile_cont(reservation_date - DATE '1970-01-01', 0.8) AS q FROM u),
s AS (SELECT u.*, CASE WHEN (reservation_date - DATE '1970-01-01') < (SELECT q FROM q) THEN 'train' ELSE 'test' END AS split FROM u),
base AS (SELECT avg(label) AS b FROM s WHERE split = 'train'),
ch AS (SELECT origin, avg(label) AS r FROM s WHERE split = 'train' AND origin IS NOT NULL GROUP BY 1),
t AS (SELECT s.booking_id, s.label, ch.r FROM s LEFT JOIN ch ON ch.origin = s.origin WHERE s.split = 'test')
SELECT booking_id, 'base_rate' AS model, label, (SELECT b FROM base) AS score FROM t
UNION ALL SELECT booking_id, 'never', label, 0.0 FROM t
UNION ALL SELECT booking_id, 'channel_rate', label, coalesce(r, (SELECT b FROM base)) FROM t

-- Status group counts, covers and shares overall, by shift and by origin.
WITH bk AS (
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
l AS (SELECT venue_id, 'all' AS dimension, 'all' AS level, status_group, people FROM sb
      UNION ALL SELECT venue_id, 'shift', shift, status_group, people FROM sb
      UNION ALL SELECT venue_id, 'origin', origin_u, status_group, people FROM sb),
g AS (SELECT venue_id, dimension, level, status_group, count(*) AS n, sum(people) AS covers FROM l GROUP BY 1, 2, 3, 4)
SELECT *, n::DOUBLE / sum(n) OVER (PARTITION BY venue_id, dimension, level) AS share, covers::DOUBLE / n AS mean_party FROM g

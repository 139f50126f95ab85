-- Cancellation and no-show percentages per venue and month over resolved bookings.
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
)
SELECT venue_id, CAST(date_trunc('month', reservation_date) AS DATE) AS month, count(*) AS n_resolved,
       100.0 * count(*) FILTER (WHERE status_group = 'cancelada') / count(*) AS cancel_pct,
       100.0 * count(*) FILTER (WHERE status_group = 'no_show') / count(*) AS no_show_pct,
       100.0 * count(*) FILTER (WHERE status_group = 'cancelada') / count(*)
         + 100.0 * count(*) FILTER (WHERE status_group = 'no_show') / count(*) AS loss_pct
FROM sb WHERE status_group IN ('completada', 'cancelada', 'no_show') GROUP BY 1, 2

-- Bookings and covers per venue, service day and status group, one copy per booking, no cut-off.
WITH bk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
      ORDER BY created_date DESC NULLS LAST, created_time DESC NULLS LAST, source_file ASC NULLS LAST,
               reservation_date ASC NULLS LAST, reservation_time ASC NULLS LAST,
               status ASC NULLS LAST, people ASC NULLS LAST, origin ASC NULLS LAST, zone ASC NULLS LAST,
               table_code ASC NULLS LAST, shift ASC NULLS LAST) AS rn FROM bookings) WHERE rn = 1)
SELECT venue_id, reservation_date,
       CASE WHEN status IN ('Sentada', 'Llegada', 'Cuenta solicitada', 'Confirmada', 'Reconfirmada') THEN 'completada'
            WHEN status IN ('Cancelado por el cliente', 'Cancelado por el restaurante') THEN 'cancelada'
            WHEN status = 'No show' THEN 'no_show' WHEN status IN ('Pendiente', 'A revisar') THEN 'pendiente'
            WHEN status = 'Liberada' THEN 'liberada' END AS status_group,
       count(*) AS n, sum(people) AS covers
FROM bk GROUP BY 1, 2, 3

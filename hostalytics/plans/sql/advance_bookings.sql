-- Bookings made at least one day before each service day.
WITH bk AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
      ORDER BY created_date DESC NULLS LAST, created_time DESC NULLS LAST, source_file ASC NULLS LAST,
               reservation_date ASC NULLS LAST, reservation_time ASC NULLS LAST,
               status ASC NULLS LAST, people ASC NULLS LAST, origin ASC NULLS LAST, zone ASC NULLS LAST,
               table_code ASC NULLS LAST, shift ASC NULLS LAST) AS rn FROM bookings) WHERE rn = 1)
SELECT venue_id, reservation_date,
       count(*) FILTER (WHERE created_date <= reservation_date - 1) AS n_advance,
       coalesce(sum(people) FILTER (WHERE created_date <= reservation_date - 1), 0) AS covers_advance,
       count(*) FILTER (WHERE created_date <= reservation_date - 1 AND people > 20) AS large_groups,
       avg(reservation_date - created_date) FILTER (WHERE created_date <= reservation_date - 1) AS mean_lead_days
FROM bk GROUP BY 1, 2

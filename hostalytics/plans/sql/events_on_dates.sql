-- Events active on each (venue, reservation date) of the bookings.
WITH req AS (SELECT DISTINCT venue_id, reservation_date AS date FROM bookings),
span AS (SELECT venue_id, min(start_date) AS lo, max(coalesce(end_date, start_date)) AS hi FROM local_events GROUP BY 1)
SELECT r.venue_id, r.date, e.event_id, e.event_name, e.category, e.suggested_intensity AS intensity,
       coalesce(r.date BETWEEN s.lo AND s.hi, false) AS covered
FROM req r
LEFT JOIN local_events e ON e.venue_id = r.venue_id AND e.start_date <= r.date AND r.date <= coalesce(e.end_date, e.start_date)
LEFT JOIN span s ON s.venue_id = r.venue_id

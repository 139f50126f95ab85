-- The report period containing each booking date, or the projected weekly period after the last one.
WITH req AS (SELECT DISTINCT venue_id, reservation_date FROM bookings),
p AS (SELECT DISTINCT venue_id, report_start, report_end FROM article_sales),
hit AS (SELECT r.venue_id, r.reservation_date, max(p.report_start) AS s FROM req r JOIN p ON p.venue_id = r.venue_id
        AND r.reservation_date BETWEEN p.report_start AND p.report_end GROUP BY 1, 2),
hit2 AS (SELECT h.venue_id, h.reservation_date, h.s, max(p.report_end) AS e FROM hit h JOIN p ON p.venue_id = h.venue_id
         AND p.report_start = h.s AND h.reservation_date <= p.report_end GROUP BY 1, 2, 3),
last AS (SELECT venue_id, max(report_end) AS le FROM p GROUP BY 1)
SELECT r.venue_id, r.reservation_date,
       CASE WHEN h.s IS NOT NULL THEN h.s
            WHEN r.reservation_date > l.le THEN CAST(l.le + CAST(1 + 7 * floor((r.reservation_date - l.le - 1) / 7) AS INTEGER) AS DATE) END AS period_start,
       CASE WHEN h.s IS NOT NULL THEN h.e
            WHEN r.reservation_date > l.le THEN CAST(l.le + CAST(7 + 7 * floor((r.reservation_date - l.le - 1) / 7) AS INTEGER) AS DATE) END AS period_end,
       CASE WHEN h.s IS NOT NULL THEN false WHEN r.reservation_date > l.le THEN true END AS projected
FROM req r LEFT JOIN hit2 h USING (venue_id, reservation_date) LEFT JOIN last l USING (venue_id)

-- Missing days between consecutive till reports of each venue.
WITH r AS (SELECT DISTINCT venue_id, report_start, report_end FROM till_tickets),
p AS (SELECT *, max(report_end) OVER (PARTITION BY venue_id ORDER BY report_start, report_end
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_end FROM r)
SELECT venue_id, previous_end, report_start AS next_start, CAST(report_start - previous_end - 1 AS INTEGER) AS gap_days
FROM p WHERE report_start - previous_end - 1 > 0

-- Weekdays on which each venue is usually closed.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
d AS (SELECT venue_id, isodow(ticket_date) - 1 AS weekday, count(DISTINCT ticket_date) AS active_dates,
             count(*)::DOUBLE / count(DISTINCT ticket_date) AS mean_rows
      FROM tickets GROUP BY 1, 2)
SELECT venue_id, weekday, active_dates, mean_rows,
       mean_rows < 0.10 * avg(mean_rows) OVER (PARTITION BY venue_id) AS closed
FROM d

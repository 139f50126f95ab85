-- Calendar days without tickets between each venue's first and last ticket day.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
span AS (SELECT venue_id, min(ticket_date) AS lo, max(ticket_date) AS hi FROM tickets GROUP BY 1),
spine AS (SELECT venue_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
names AS (SELECT holiday_date, arg_min(holiday_name, level) AS holiday_name FROM holidays WHERE is_holiday = 1 GROUP BY 1)
SELECT s.venue_id, s.date, isodow(s.date) - 1 AS weekday, n.holiday_name
FROM spine s LEFT JOIN names n ON n.holiday_date = s.date
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.venue_id = s.venue_id AND t.ticket_date = s.date)

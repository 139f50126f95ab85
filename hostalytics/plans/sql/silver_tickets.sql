-- Deduplicated tickets with weekday, Monday flag and the 99.9th percentile flag.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
q AS (SELECT venue_id, quantile_cont(document_total, 0.999) AS q FROM tickets GROUP BY venue_id)
SELECT t.venue_id, document_id, ticket_date, document_total, receipt_count, source_file,
       isodow(ticket_date) - 1 AS weekday, isodow(ticket_date) = 1 AS is_monday,
       coalesce(document_total > q.q, false) AS high_total
FROM tickets t LEFT JOIN q USING (venue_id)

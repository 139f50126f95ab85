-- Revenue and ticket statistics per venue and day over deduplicated tickets.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
)
SELECT venue_id, ticket_date, CAST(sum(CAST(document_total AS DECIMAL(18,4))) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT document_id) AS n_tickets,
       CAST(sum(CAST(document_total AS DECIMAL(18,4))) AS DECIMAL(18,2))::DOUBLE / count(DISTINCT document_id) AS avg_ticket,
       median(document_total) AS median_ticket, stddev_samp(document_total) AS std_ticket, max(document_total) AS max_ticket
FROM tickets GROUP BY venue_id, ticket_date

-- First 80 percent of each venue's open days train, the rest test.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
d AS (SELECT DISTINCT venue_id, ticket_date AS date FROM tickets),
r AS (SELECT venue_id, date, CAST(row_number() OVER (PARTITION BY venue_id ORDER BY date) - 1 AS INTEGER) AS row_no,
             count(*) OVER (PARTITION BY venue_id) AS n FROM d)
SELECT venue_id, date, row_no, CASE WHEN row_no < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM r

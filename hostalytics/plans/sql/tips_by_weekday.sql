-- Tips dated by their ticket, by weekday.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
tl AS (SELECT DISTINCT venue_id, source_file, report_start, report_end, report_generated_on, terminal_start,
              terminal_end, turn, trim(document_id) AS document_id, document_amount, tip, document_total
       FROM tip_lines WHERE NOT upper(trim(document_id)) LIKE 'TOTAL%'),
tips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
           ORDER BY report_generated_on DESC, source_file DESC, document_amount DESC NULLS LAST, tip DESC NULLS LAST,
                    document_total DESC NULLS LAST) AS rn FROM tl) WHERE rn = 1)
SELECT isodow(t.ticket_date) - 1 AS weekday, count(p.tip) AS n_tips, avg(p.tip) AS mean_tip,
       avg(CASE WHEN p.document_amount > 0 THEN p.tip / p.document_amount END) AS mean_ratio
FROM tips p JOIN tickets t USING (venue_id, document_id) GROUP BY 1

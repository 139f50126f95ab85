-- Tip lines without subtotal rows, one per document, with sum and ratio checks.
WITH tl AS (SELECT DISTINCT venue_id, source_file, report_start, report_end, report_generated_on, terminal_start,
              terminal_end, turn, trim(document_id) AS document_id, document_amount, tip, document_total
       FROM tip_lines WHERE NOT upper(trim(document_id)) LIKE 'TOTAL%'),
tips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
           ORDER BY report_generated_on DESC, source_file DESC, document_amount DESC NULLS LAST, tip DESC NULLS LAST,
                    document_total DESC NULLS LAST) AS rn FROM tl) WHERE rn = 1)
SELECT venue_id, document_id, document_amount, tip, document_total,
       coalesce(abs(round(coalesce(document_amount, 0) + coalesce(tip, 0), 2) - round(document_total, 2)) > 0.01, false) AS sum_mismatch,
       coalesce(tip > document_amount, false) AS tip_above_amount,
       CASE WHEN document_amount <> 0 THEN tip / document_amount END AS tip_ratio
FROM tips

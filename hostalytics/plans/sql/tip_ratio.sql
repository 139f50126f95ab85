-- Tip as a percentage of the amount per venue, anomalies excluded.
WITH tl AS (SELECT DISTINCT venue_id, source_file, report_start, report_end, report_generated_on, terminal_start,
              terminal_end, turn, trim(document_id) AS document_id, document_amount, tip, document_total
       FROM tip_lines WHERE NOT upper(trim(document_id)) LIKE 'TOTAL%'),
tips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
           ORDER BY report_generated_on DESC, source_file DESC, document_amount DESC NULLS LAST, tip DESC NULLS LAST,
                    document_total DESC NULLS LAST) AS rn FROM tl) WHERE rn = 1),
k AS (SELECT venue_id, tip, 100.0 * tip / document_amount AS r FROM tips
      WHERE tip IS NOT NULL AND document_amount > 0 AND NOT coalesce(tip > document_amount, false))
SELECT venue_id, count(*) AS n, avg(r) AS mean_ratio_pct, median(r) AS median_ratio_pct,
       quantile_cont(tip, 0.99) AS p99_tip, quantile_cont(r, 0.99) AS p99_ratio_pct
FROM k GROUP BY 1

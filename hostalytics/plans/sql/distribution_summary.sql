-- Equal-width histogram (30 bins, the maximum in the last) and box statistics of ticket totals per venue.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
st AS (SELECT venue_id, min(document_total) AS lo, max(document_total) AS hi, count(*) AS n,
              quantile_cont(document_total, 0.25) AS q1, median(document_total) AS med, quantile_cont(document_total, 0.75) AS q3
       FROM tickets GROUP BY 1),
b AS (SELECT t.venue_id, CASE WHEN (hi - lo) / 30 > 0 THEN least(floor((document_total - lo) / ((hi - lo) / 30)) + 1, 30) ELSE 1 END AS bin
      FROM tickets t JOIN st USING (venue_id)),
cnt AS (SELECT venue_id, CAST(bin AS INTEGER) AS bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT venue_id, lo, hi, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM st)
SELECT g.venue_id, 'bin' AS kind, g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 30 AS lo, g.lo + g.bin * (g.hi - g.lo) / 30 AS hi,
       coalesce(c.n, 0) AS n, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3,
       CAST(NULL AS DOUBLE) AS whisker_lo, CAST(NULL AS DOUBLE) AS whisker_hi
FROM grid g LEFT JOIN cnt c USING (venue_id, bin)
UNION ALL
SELECT st.venue_id, 'box', 0, lo, hi, n, q1, med, q3,
       (SELECT min(document_total) FROM tickets t WHERE t.venue_id = st.venue_id AND document_total >= q1 - 1.5 * (q3 - q1)),
       (SELECT max(document_total) FROM tickets t WHERE t.venue_id = st.venue_id AND document_total <= q3 + 1.5 * (q3 - q1))
FROM st

-- Robust and fence statistics of ticket totals per venue, and the values both rules flag.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
s AS (SELECT venue_id, count(*) AS n, avg(document_total) AS m, stddev_samp(document_total) AS sd,
             median(document_total) AS median, quantile_cont(document_total, 0.25) AS q1, quantile_cont(document_total, 0.75) AS q3,
             CASE WHEN count(*) > 2 THEN
               (avg(power(document_total - (SELECT 0), 1)) * 0 +
                (sum(power(document_total, 3)) / count(*) - 3 * avg(document_total) * sum(power(document_total, 2)) / count(*)
                 + 2 * power(avg(document_total), 3)) / power(stddev_pop(document_total), 3))
               * sqrt(count(*) * (count(*) - 1.0)) / (count(*) - 2) END AS skew
      FROM tickets GROUP BY 1),
md AS (SELECT t.venue_id, median(abs(t.document_total - s.median)) AS mad FROM tickets t JOIN s USING (venue_id) GROUP BY 1),
j AS (SELECT t.document_total AS x, s.*, md.mad FROM tickets t JOIN s USING (venue_id) JOIN md USING (venue_id)),
f AS (SELECT *, CASE WHEN coalesce(abs(skew) >= 1, false)
                     THEN abs(x - median) / (CASE WHEN mad = 0 THEN 0.01 ELSE mad END / 0.6745) > 8
                     ELSE coalesce(abs((x - m) / sd) > 3, false) END
                AND (x < q1 - 3 * (q3 - q1) OR x > q3 + 3 * (q3 - q1)) AS out FROM j)
SELECT venue_id, any_value(n) AS n, any_value(skew) AS skew, any_value(median) AS median, any_value(mad) AS mad,
       any_value(q1) AS q1, any_value(q3) AS q3, count(*) FILTER (WHERE out) AS n_outliers
FROM f GROUP BY venue_id

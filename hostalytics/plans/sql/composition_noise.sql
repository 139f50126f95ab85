-- Error floor of the daily average ticket over each venue's last 20 percent of open days.
WITH t0 AS (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id ORDER BY report_generated_on DESC, source_file DESC,
              ticket_date DESC, document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn FROM till_tickets),
d AS (SELECT venue_id, ticket_date, count(DISTINCT document_id) AS n, stddev_samp(document_total) AS sd
      FROM t0 WHERE rn = 1 AND document_total IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY ticket_date) - 1 AS i, count(*) OVER (PARTITION BY venue_id) AS m FROM d)
SELECT venue_id, count(*) AS n_days, avg(sd / sqrt(n)) AS floor FROM r WHERE i >= floor(m * 0.8) AND n >= 2 GROUP BY 1

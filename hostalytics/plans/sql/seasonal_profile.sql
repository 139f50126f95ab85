-- Daily revenue statistics by weekday and by month.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
d AS (SELECT venue_id, ticket_date, sum(CAST(document_total AS DECIMAL(18,4)))::DOUBLE AS rev FROM tickets GROUP BY 1, 2),
k AS (SELECT venue_id, 'weekday' AS "by", isodow(ticket_date) - 1 AS bucket, rev FROM d
      UNION ALL SELECT venue_id, 'month', month(ticket_date), rev FROM d)
SELECT venue_id, "by", bucket, avg(rev) AS mean, median(rev) AS median, stddev_samp(rev) AS std, count(*) AS n_days
FROM k GROUP BY 1, 2, 3

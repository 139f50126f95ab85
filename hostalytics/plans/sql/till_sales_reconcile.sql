-- Amount of each article sales report beside the till tickets of the same venue and days.
WITH reports AS (
  SELECT venue_id, report_start, report_end, sum(CASE WHEN amount <= 0 AND units > 0 THEN 0 ELSE amount END) AS sales_amount
  FROM (SELECT DISTINCT * FROM article_sales) GROUP BY ALL
),
tickets AS (
  SELECT venue_id, ticket_date, document_total
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
till AS (
  SELECT r.venue_id, report_start, report_end, CAST(coalesce(sum(document_total), 0) AS DOUBLE) AS till_amount,
         count(DISTINCT ticket_date) AS days
  FROM reports r LEFT JOIN tickets t ON t.venue_id = r.venue_id AND ticket_date BETWEEN report_start AND report_end
  GROUP BY ALL
)
SELECT venue_id, report_start, report_end, sales_amount, till_amount, greatest(report_end - report_start + 1, 0) - days AS days_without_tickets,
       sales_amount - till_amount AS difference,
       CASE WHEN till_amount <> 0 THEN 100 * (sales_amount - till_amount) / till_amount END AS difference_pct
FROM reports JOIN till USING (venue_id, report_start, report_end)

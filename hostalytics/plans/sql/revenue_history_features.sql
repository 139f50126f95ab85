-- Lags and trailing statistics of daily revenue, only rows at least one back.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
d AS (SELECT venue_id, ticket_date, sum(CAST(document_total AS DECIMAL(18,4)))::DECIMAL(18,2)::DOUBLE AS r FROM tickets GROUP BY 1, 2)
SELECT venue_id, ticket_date,
  lag(r, 1) OVER w AS lag_1, lag(r, 3) OVER w AS lag_3, lag(r, 7) OVER w AS lag_7, lag(r, 14) OVER w AS lag_14,
  lag(r, 21) OVER w AS lag_21, lag(r, 28) OVER w AS lag_28,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) >= 2 THEN avg(r) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS mean_3,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 2 THEN avg(r) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS mean_7,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) >= 4 THEN avg(r) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS mean_14,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 9 THEN avg(r) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS mean_28,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) >= 30 THEN avg(r) OVER (w ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) END AS mean_90,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 2 THEN stddev_samp(r) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS std_7,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) >= 4 THEN stddev_samp(r) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS std_14,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 9 THEN stddev_samp(r) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS std_28,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 2 THEN sum(r) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS sum_7,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) >= 4 THEN sum(r) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS sum_14,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 9 THEN sum(r) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS sum_28,
  CASE WHEN count(r) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 2 AND count(r) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 9
       THEN avg(r) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) - avg(r) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS trend
FROM d WINDOW w AS (PARTITION BY venue_id ORDER BY ticket_date)

-- Holiday, day-before, day-after and bridge flags of each ticket day.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
h AS (SELECT DISTINCT holiday_date FROM holidays WHERE is_holiday = 1),
d AS (SELECT DISTINCT venue_id, ticket_date AS date FROM tickets),
f AS (SELECT venue_id, date,
        date IN (SELECT holiday_date FROM h) AS is_holiday,
        CAST(date + 1 AS DATE) IN (SELECT holiday_date FROM h) AS holiday_tomorrow,
        CAST(date - 1 AS DATE) IN (SELECT holiday_date FROM h) AS holiday_yesterday FROM d)
SELECT *, (isodow(date) = 1 AND holiday_tomorrow) OR (isodow(date) = 5 AND holiday_yesterday) AS bridge FROM f

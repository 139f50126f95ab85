-- Weekly (closing Sunday) and monthly revenue, tickets and bookings per venue, empty buckets kept.
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL
),
bk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
      ORDER BY created_date DESC NULLS LAST, created_time DESC NULLS LAST, source_file ASC NULLS LAST,
               reservation_date ASC NULLS LAST, reservation_time ASC NULLS LAST,
               status ASC NULLS LAST, people ASC NULLS LAST, origin ASC NULLS LAST, zone ASC NULLS LAST,
               table_code ASC NULLS LAST, shift ASC NULLS LAST) AS rn FROM bookings) WHERE rn = 1),
span AS (SELECT venue_id, min(ticket_date) AS lo, max(ticket_date) AS hi FROM tickets GROUP BY 1),
spine AS (SELECT venue_id, 'W' AS freq, CAST(unnest(generate_series(CAST(lo + CAST(7 - isodow(lo) AS INTEGER) AS DATE), CAST(hi + CAST(7 - isodow(hi) AS INTEGER) AS DATE), INTERVAL 7 DAY)) AS DATE) AS bucket FROM span
          UNION ALL
          SELECT venue_id, 'M', CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE), INTERVAL 1 MONTH)) AS DATE) FROM span),
tw AS (SELECT venue_id, 'W' AS freq, CAST(ticket_date + CAST(7 - isodow(ticket_date) AS INTEGER) AS DATE) AS bucket, document_total FROM tickets
       UNION ALL SELECT venue_id, 'M', CAST(date_trunc('month', ticket_date) AS DATE), document_total FROM tickets),
t AS (SELECT venue_id, freq, bucket, sum(CAST(document_total AS DECIMAL(18,4)))::DOUBLE AS revenue, count(*) AS n_tickets,
             median(document_total) AS median_ticket FROM tw GROUP BY 1, 2, 3),
bw AS (SELECT venue_id, 'W' AS freq, CAST(reservation_date + CAST(7 - isodow(reservation_date) AS INTEGER) AS DATE) AS bucket FROM bk
       UNION ALL SELECT venue_id, 'M', CAST(date_trunc('month', reservation_date) AS DATE) FROM bk),
b AS (SELECT venue_id, freq, bucket, count(*) AS n_bookings FROM bw GROUP BY 1, 2, 3)
SELECT s.venue_id, s.freq, s.bucket, coalesce(t.revenue, 0.0) AS revenue, coalesce(t.n_tickets, 0) AS n_tickets, t.median_ticket,
       coalesce(b.n_bookings, 0) AS n_bookings
FROM spine s LEFT JOIN t USING (venue_id, freq, bucket) LEFT JOIN b USING (venue_id, freq, bucket)

-- Weekly revenue, tickets, bookings, no-show rate, tips and reviews per venue (weeks labelled by Monday).
WITH tickets AS (
  SELECT venue_id, document_id, ticket_date, document_total, receipt_count, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
          ORDER BY report_generated_on DESC, source_file DESC, ticket_date DESC,
                   document_total DESC NULLS LAST, receipt_count DESC NULLS LAST) AS rn
        FROM till_tickets)
  WHERE rn = 1 AND document_total IS NOT NULL),
bk AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
      ORDER BY created_date DESC NULLS LAST, created_time DESC NULLS LAST, source_file ASC NULLS LAST,
               reservation_date ASC NULLS LAST, reservation_time ASC NULLS LAST,
               status ASC NULLS LAST, people ASC NULLS LAST, origin ASC NULLS LAST, zone ASC NULLS LAST,
               table_code ASC NULLS LAST, shift ASC NULLS LAST) AS rn FROM bookings)
  WHERE rn = 1 AND reservation_date <= (SELECT max(ticket_date) FROM till_tickets)
),
sb AS (
  SELECT *, CASE WHEN status IN ('Sentada', 'Llegada', 'Cuenta solicitada', 'Confirmada', 'Reconfirmada') THEN 'completada'
                 WHEN status IN ('Cancelado por el cliente', 'Cancelado por el restaurante') THEN 'cancelada'
                 WHEN status = 'No show' THEN 'no_show'
                 WHEN status IN ('Pendiente', 'A revisar') THEN 'pendiente'
                 WHEN status = 'Liberada' THEN 'liberada' END AS status_group,
            CASE WHEN origin = 'app-movil' THEN 'appmovil' ELSE origin END AS origin_u
  FROM bk
),
r AS (
  SELECT substr(platform, 1, 2) || '_' || source_review_id AS review_id, platform, venue_id, author, rating, review_text, owner_response,
         sentiment_source, dishes,
         coalesce(review_date, CAST(scraped_on - CAST(
           CASE WHEN regexp_extract(lower(trim(coalesce(review_date_relative, ''))), 'hace\s+(\d+|un|una)\s+', 1) IN ('un', 'una') THEN 1
                ELSE TRY_CAST(nullif(regexp_extract(lower(trim(coalesce(review_date_relative, ''))), 'hace\s+(\d+|un|una)\s+', 1), '') AS INTEGER) END
           * CASE WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+d[ií]as?') THEN 1
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+semanas?') THEN 7
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+mes(es)?') THEN 30
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+a[ñn]os?') THEN 365 END
           AS INTEGER) AS DATE)) AS review_date
  FROM reviews),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author, review_text ORDER BY review_id) AS rn FROM r) WHERE rn = 1),
tl AS (SELECT DISTINCT venue_id, source_file, report_start, report_end, report_generated_on, terminal_start,
              terminal_end, turn, trim(document_id) AS document_id, document_amount, tip, document_total
       FROM tip_lines WHERE NOT upper(trim(document_id)) LIKE 'TOTAL%'),
tips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, document_id
           ORDER BY report_generated_on DESC, source_file DESC, document_amount DESC NULLS LAST, tip DESC NULLS LAST,
                    document_total DESC NULLS LAST) AS rn FROM tl) WHERE rn = 1),
t AS (SELECT venue_id, CAST(ticket_date - CAST(isodow(ticket_date) - 1 AS INTEGER) AS DATE) AS week,
             sum(CAST(document_total AS DECIMAL(18,4)))::DOUBLE AS revenue, count(*) AS n_tickets FROM tickets GROUP BY 1, 2),
b AS (SELECT venue_id, CAST(reservation_date - CAST(isodow(reservation_date) - 1 AS INTEGER) AS DATE) AS week, count(*) AS n_bookings,
             count(*) FILTER (WHERE status_group = 'no_show') AS ns,
             count(*) FILTER (WHERE status_group IN ('completada', 'cancelada', 'no_show')) AS res FROM sb GROUP BY 1, 2),
tp AS (SELECT p.venue_id, CAST(k.ticket_date - CAST(isodow(k.ticket_date) - 1 AS INTEGER) AS DATE) AS week, sum(p.tip) AS tips
       FROM tips p JOIN tickets k USING (venue_id, document_id) GROUP BY 1, 2),
rv AS (SELECT venue_id, CAST(review_date - CAST(isodow(review_date) - 1 AS INTEGER) AS DATE) AS week, count(*) AS n_reviews,
              avg(rating) AS mean_rating FROM u GROUP BY 1, 2)
SELECT t.venue_id, t.week, t.revenue, t.n_tickets, coalesce(b.n_bookings, 0) AS n_bookings,
       CASE WHEN b.res > 0 THEN 100.0 * b.ns / b.res END AS no_show_rate, tp.tips,
       coalesce(rv.n_reviews, 0) AS n_reviews, rv.mean_rating
FROM t LEFT JOIN b USING (venue_id, week) LEFT JOIN tp USING (venue_id, week) LEFT JOIN rv USING (venue_id, week)

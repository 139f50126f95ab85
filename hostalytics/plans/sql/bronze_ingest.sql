-- Rows, quarantined rows, extra copies and date range of every raw table.
SELECT 'till_tickets' AS table_name, count(*) AS rows, count(*) FILTER (WHERE ticket_date IS NULL OR document_id IS NULL OR document_total IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM till_tickets)) AS duplicates, min(ticket_date) AS min_date, max(ticket_date) AS max_date
FROM till_tickets
UNION ALL
SELECT 'tip_lines' AS table_name, count(*) AS rows, count(*) FILTER (WHERE document_id IS NULL OR tip IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tip_lines)) AS duplicates, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date
FROM tip_lines
UNION ALL
SELECT 'article_sales' AS table_name, count(*) AS rows, count(*) FILTER (WHERE article_code IS NULL OR units IS NULL OR amount IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM article_sales)) AS duplicates, min(report_start) AS min_date, max(report_start) AS max_date
FROM article_sales
UNION ALL
SELECT 'bookings' AS table_name, count(*) AS rows, count(*) FILTER (WHERE reservation_date IS NULL OR people IS NULL OR status IS NULL OR shift IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings)) AS duplicates, min(reservation_date) AS min_date, max(reservation_date) AS max_date
FROM bookings
UNION ALL
SELECT 'booking_changes' AS table_name, count(*) AS rows, count(*) FILTER (WHERE seq IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM booking_changes)) AS duplicates, min(booking_date) AS min_date, max(booking_date) AS max_date
FROM booking_changes
UNION ALL
SELECT 'local_events' AS table_name, count(*) AS rows, count(*) FILTER (WHERE event_id IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM local_events)) AS duplicates, min(start_date) AS min_date, max(start_date) AS max_date
FROM local_events
UNION ALL
SELECT 'weather_lines' AS table_name, count(*) AS rows, count(*) FILTER (WHERE venue_id IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_lines)) AS duplicates, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date
FROM weather_lines
UNION ALL
SELECT 'invoice_words' AS table_name, count(*) AS rows, count(*) FILTER (WHERE venue_id IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_words)) AS duplicates, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date
FROM invoice_words
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS rows, count(*) FILTER (WHERE source_review_id IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS duplicates, min(review_date) AS min_date, max(review_date) AS max_date
FROM reviews
UNION ALL
SELECT 'assistant_answers' AS table_name, count(*) AS rows, count(*) FILTER (WHERE answer_id IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assistant_answers)) AS duplicates, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date
FROM assistant_answers
UNION ALL
SELECT 'catalog_articles' AS table_name, count(*) AS rows, count(*) FILTER (WHERE article_code IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_articles)) AS duplicates, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date
FROM catalog_articles
UNION ALL
SELECT 'holidays' AS table_name, count(*) AS rows, count(*) FILTER (WHERE holiday_date IS NULL) AS quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM holidays)) AS duplicates, min(holiday_date) AS min_date, max(holiday_date) AS max_date
FROM holidays

-- Rows, columns, worst null share, extra copies and date range of five raw tables.
WITH nn0 AS (SELECT column_name, nulls, row_number() OVER () AS pos FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM till_tickets) ON COLUMNS(*) INTO NAME column_name VALUE nulls)),
nn1 AS (SELECT column_name, nulls, row_number() OVER () AS pos FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM bookings) ON COLUMNS(*) INTO NAME column_name VALUE nulls)),
nn2 AS (SELECT column_name, nulls, row_number() OVER () AS pos FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM article_sales) ON COLUMNS(*) INTO NAME column_name VALUE nulls)),
nn3 AS (SELECT column_name, nulls, row_number() OVER () AS pos FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM tip_lines) ON COLUMNS(*) INTO NAME column_name VALUE nulls)),
nn4 AS (SELECT column_name, nulls, row_number() OVER () AS pos FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM reviews) ON COLUMNS(*) INTO NAME column_name VALUE nulls))
SELECT 'till_tickets' AS table_name, (SELECT count(*) FROM till_tickets) AS n_rows, CAST((SELECT count(*) FROM nn0) AS INTEGER) AS n_columns,
       round(100.0 * (SELECT max(nulls) FROM nn0) / (SELECT count(*) FROM till_tickets), 2) AS max_null_pct,
       (SELECT arg_max(column_name, struct_pack(a := nulls, b := -pos)) FROM nn0) AS worst_column,
       (SELECT count(*) FROM till_tickets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM till_tickets)) AS duplicate_rows,
       (SELECT min(ticket_date) FROM till_tickets) AS min_date, (SELECT max(ticket_date) FROM till_tickets) AS max_date
UNION ALL
SELECT 'bookings' AS table_name, (SELECT count(*) FROM bookings) AS n_rows, CAST((SELECT count(*) FROM nn1) AS INTEGER) AS n_columns,
       round(100.0 * (SELECT max(nulls) FROM nn1) / (SELECT count(*) FROM bookings), 2) AS max_null_pct,
       (SELECT arg_max(column_name, struct_pack(a := nulls, b := -pos)) FROM nn1) AS worst_column,
       (SELECT count(*) FROM bookings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings)) AS duplicate_rows,
       (SELECT min(reservation_date) FROM bookings) AS min_date, (SELECT max(reservation_date) FROM bookings) AS max_date
UNION ALL
SELECT 'article_sales' AS table_name, (SELECT count(*) FROM article_sales) AS n_rows, CAST((SELECT count(*) FROM nn2) AS INTEGER) AS n_columns,
       round(100.0 * (SELECT max(nulls) FROM nn2) / (SELECT count(*) FROM article_sales), 2) AS max_null_pct,
       (SELECT arg_max(column_name, struct_pack(a := nulls, b := -pos)) FROM nn2) AS worst_column,
       (SELECT count(*) FROM article_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM article_sales)) AS duplicate_rows,
       (SELECT min(report_start) FROM article_sales) AS min_date, (SELECT max(report_start) FROM article_sales) AS max_date
UNION ALL
SELECT 'tip_lines' AS table_name, (SELECT count(*) FROM tip_lines) AS n_rows, CAST((SELECT count(*) FROM nn3) AS INTEGER) AS n_columns,
       round(100.0 * (SELECT max(nulls) FROM nn3) / (SELECT count(*) FROM tip_lines), 2) AS max_null_pct,
       (SELECT arg_max(column_name, struct_pack(a := nulls, b := -pos)) FROM nn3) AS worst_column,
       (SELECT count(*) FROM tip_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tip_lines)) AS duplicate_rows,
       (SELECT min(report_start) FROM tip_lines) AS min_date, (SELECT max(report_start) FROM tip_lines) AS max_date
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS n_rows, CAST((SELECT count(*) FROM nn4) AS INTEGER) AS n_columns,
       round(100.0 * (SELECT max(nulls) FROM nn4) / (SELECT count(*) FROM reviews), 2) AS max_null_pct,
       (SELECT arg_max(column_name, struct_pack(a := nulls, b := -pos)) FROM nn4) AS worst_column,
       (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS duplicate_rows,
       (SELECT min(review_date) FROM reviews) AS min_date, (SELECT max(review_date) FROM reviews) AS max_date

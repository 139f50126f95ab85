-- Audit of each venue's sales report periods over all raw rows.
SELECT venue_id, report_start, report_end, CAST(report_end - report_start + 1 AS INTEGER) AS days, count(*) AS n_rows,
       count(DISTINCT article_code) AS n_articles, sum(units) AS units, sum(amount) AS amount,
       count(*) FILTER (WHERE amount < 0) AS negative_amount_rows,
       count(*) FILTER (WHERE article_name IS NULL) AS missing_name_rows,
       (report_end - report_start + 1) <> 7 AS non_weekly
FROM article_sales GROUP BY 1, 2, 3

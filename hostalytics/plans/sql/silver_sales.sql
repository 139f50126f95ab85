-- Distinct sales lines with complimentary flag, period length and prices.
WITH s AS (SELECT DISTINCT * FROM article_sales),
c AS (SELECT *, coalesce(amount <= 0 AND units > 0, false) AS complimentary FROM s)
SELECT venue_id, source_file, report_start, report_end, department_code, department_name, article_code, article_name,
       units, CASE WHEN complimentary THEN 0.0 ELSE amount END AS amount, complimentary,
       CAST(report_end - report_start + 1 AS INTEGER) AS period_days,
       units / (report_end - report_start + 1) AS units_per_day,
       CASE WHEN NOT complimentary AND units <> 0 THEN amount / units END AS unit_price
FROM c

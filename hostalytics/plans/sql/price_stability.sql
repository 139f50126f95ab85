-- Unit price variability per article across venues, catch-all names and department count.
WITH s AS (SELECT DISTINCT * FROM article_sales),
c AS (SELECT *, coalesce(amount <= 0 AND units > 0, false) AS comp FROM s),
p AS (SELECT article_code, (CASE WHEN comp THEN 0.0 ELSE amount END) / units AS price FROM c WHERE units > 0 AND NOT comp),
g AS (SELECT article_code, count(*) AS n_rows, avg(price) AS mean_price, stddev_samp(price) AS std_price,
             max(price) - min(price) AS price_range FROM p GROUP BY 1),
names AS (SELECT article_code, bool_or(coalesce(regexp_matches(lower(article_name), 'varios|otros|suplemento'), false)) AS catch_all
          FROM c GROUP BY 1),
nd AS (SELECT article_code, count(DISTINCT department_code) AS n_departments FROM c
       WHERE department_code IS NOT NULL AND department_code NOT IN (98, 99) GROUP BY 1)
SELECT g.article_code, n_rows, mean_price, std_price, price_range, CASE WHEN mean_price <> 0 THEN std_price / mean_price END AS cv,
       n_rows >= 10 AS trusted, coalesce(catch_all, false) AS catch_all, coalesce(n_departments, 0) AS n_departments
FROM g LEFT JOIN names USING (article_code) LEFT JOIN nd USING (article_code)

-- Top trimmed article names by count, sum, mean and median of amount.
WITH c AS (SELECT trim(article_name) AS category, amount FROM article_sales
           WHERE article_name IS NOT NULL AND trim(article_name) <> ''),
g AS (SELECT category, count(*)::DOUBLE AS "count", sum(amount) AS "sum", avg(amount) AS mean, median(amount) AS median
      FROM c GROUP BY 1),
l AS (SELECT 'count' AS stat, category, "count" AS value FROM g UNION ALL SELECT 'sum', category, "sum" FROM g
      UNION ALL SELECT 'mean', category, mean FROM g UNION ALL SELECT 'median', category, median FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY stat ORDER BY value DESC NULLS LAST, category) AS rank FROM l)
SELECT stat, CAST(rank AS INTEGER) AS rank, category, value FROM r WHERE rank <= 10

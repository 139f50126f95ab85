-- Pareto ranking of articles and departments by amount per venue.
WITH s AS (SELECT DISTINCT * FROM article_sales),
c AS (SELECT venue_id, article_code, department_code, CASE WHEN coalesce(amount <= 0 AND units > 0, false) THEN NULL ELSE amount END AS amount,
             coalesce(amount <= 0 AND units > 0, false) AS comp FROM s),
l AS (SELECT venue_id, 'article' AS level, article_code AS code, amount FROM c WHERE NOT comp
      UNION ALL SELECT venue_id, 'department', department_code, amount FROM c WHERE NOT comp),
g AS (SELECT venue_id, level, code, sum(amount) AS amount FROM l GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY venue_id, level ORDER BY amount DESC, code ASC NULLS LAST) AS INTEGER) AS rank,
             amount / sum(amount) OVER (PARTITION BY venue_id, level) AS share FROM g),
cs AS (SELECT *, sum(share) OVER (PARTITION BY venue_id, level ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share FROM r)
SELECT venue_id, level, code, amount, rank, share, cum_share,
       count(*) FILTER (WHERE cum_share <= 0.8) OVER (PARTITION BY venue_id, level) + 1 AS items_to_80
FROM cs

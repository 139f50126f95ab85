-- Catalogue codes against sold codes and menu codes.
WITH cat AS (SELECT article_code, true AS in_catalog, bool_or(coalesce(on_menu, false)) AS in_menu
             FROM catalog_articles GROUP BY 1),
sold AS (SELECT DISTINCT article_code, true AS in_sold FROM article_sales WHERE article_code IS NOT NULL)
SELECT coalesce(c.article_code, s.article_code) AS article_code, coalesce(in_catalog, false) AS in_catalog,
       coalesce(in_sold, false) AS in_sold, coalesce(in_menu, false) AS in_menu,
       CASE WHEN in_catalog AND in_sold THEN 'both' WHEN in_catalog THEN 'catalog_only' ELSE 'sold_only' END AS class
FROM cat c FULL OUTER JOIN sold s ON c.article_code = s.article_code

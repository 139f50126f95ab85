-- Spelling variants of article and department names mapped to their most frequent spelling.
WITH v AS (SELECT 'article_name' AS column_name, article_name AS value FROM article_sales
           UNION ALL SELECT 'department_name', department_name FROM article_sales
           UNION ALL SELECT 'article_name', article_name FROM catalog_articles
           UNION ALL SELECT 'department_name', department_name FROM catalog_articles),
g AS (SELECT column_name, value, regexp_replace(lower(value), '[^\p{L}\p{N}]', '', 'g') AS k, count(*) AS n
      FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
c AS (SELECT column_name, k, arg_min(value, struct_pack(a := -n, b := value)) AS canonical FROM g GROUP BY 1, 2)
SELECT g.column_name, g.value, c.canonical, g.n FROM g JOIN c USING (column_name, k)

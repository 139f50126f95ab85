-- Sold articles missing from the catalogue and tipped documents missing from the tickets.
SELECT 'article' AS "check", CAST(NULL AS BIGINT) AS venue_id, CAST(article_code AS VARCHAR) AS key, count(*) AS n_rows
FROM article_sales WHERE article_code IS NOT NULL AND article_code NOT IN (SELECT article_code FROM catalog_articles) GROUP BY article_code
UNION ALL
SELECT 'tip_document', t.venue_id, t.document_id, count(*)
FROM (SELECT venue_id, trim(document_id) AS document_id FROM tip_lines WHERE NOT upper(trim(document_id)) LIKE 'TOTAL%') t
WHERE NOT EXISTS (SELECT 1 FROM till_tickets k WHERE k.venue_id = t.venue_id AND k.document_id = t.document_id)
GROUP BY t.venue_id, t.document_id

-- Dish mentions of reviews mapped to catalogue articles by normalised name.
WITH r AS (
  SELECT substr(platform, 1, 2) || '_' || source_review_id AS review_id, platform, venue_id, author, rating, review_text, owner_response,
         sentiment_source, dishes,
         coalesce(review_date, CAST(scraped_on - CAST(
           CASE WHEN regexp_extract(lower(trim(coalesce(review_date_relative, ''))), 'hace\s+(\d+|un|una)\s+', 1) IN ('un', 'una') THEN 1
                ELSE TRY_CAST(nullif(regexp_extract(lower(trim(coalesce(review_date_relative, ''))), 'hace\s+(\d+|un|una)\s+', 1), '') AS INTEGER) END
           * CASE WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+d[ií]as?') THEN 1
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+semanas?') THEN 7
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+mes(es)?') THEN 30
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+a[ñn]os?') THEN 365 END
           AS INTEGER) AS DATE)) AS review_date
  FROM reviews),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author, review_text ORDER BY review_id) AS rn FROM r) WHERE rn = 1),
dict AS (SELECT trim(regexp_replace(lower(strip_accents(article_name)), '\s+', ' ', 'g')) AS norm, min(article_code) AS article_code
         FROM catalog_articles GROUP BY 1),
m AS (SELECT review_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position, unnest(l) AS mention
      FROM (SELECT review_id, list_filter(list_transform(string_split(coalesce(dishes, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS l FROM u))
SELECT m.review_id, m.position, m.mention, d.article_code
FROM m JOIN dict d ON d.norm = trim(regexp_replace(lower(strip_accents(m.mention)), '\s+', ' ', 'g'))

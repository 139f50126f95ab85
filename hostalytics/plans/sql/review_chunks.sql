-- One templated retrieval chunk per unified review.
WITH r AS (
  SELECT substr(platform, 1, 2) || '_' || source_review_id AS review_id, platform, venue_id, author, rating, review_text,
         coalesce(review_date, CAST(scraped_on - CAST(
           CASE WHEN regexp_extract(lower(trim(coalesce(review_date_relative, ''))), 'hace\s+(\d+|un|una)\s+', 1) IN ('un', 'una') THEN 1
                ELSE TRY_CAST(nullif(regexp_extract(lower(trim(coalesce(review_date_relative, ''))), 'hace\s+(\d+|un|una)\s+', 1), '') AS INTEGER) END
           * CASE WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+d[ií]as?') THEN 1
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+semanas?') THEN 7
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+mes(es)?') THEN 30
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+a[ñn]os?') THEN 365 END
           AS INTEGER) AS DATE)) AS review_date
  FROM reviews),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author, review_text ORDER BY review_id) AS rn FROM r) WHERE rn = 1)
SELECT review_id AS chunk_id, venue_id,
       'Reseña ' || coalesce(platform, '') || ' (' || coalesce(strftime(review_date, '%Y-%m-%d'), '') || ', '
       || coalesce(CAST(rating AS VARCHAR), '') || '/5): ' || coalesce(review_text, '') AS text
FROM u

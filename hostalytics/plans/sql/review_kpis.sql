-- Monthly sentiment mix per platform, and reply rate and price by label.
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
p AS (SELECT *, CASE WHEN regexp_matches(lower(coalesce(r2.price_range, '')), '(\d+(?:[.,]\d+)?)\s*[-–]\s*(\d+(?:[.,]\d+)?)')
          THEN (TRY_CAST(replace(regexp_extract(lower(r2.price_range), '(\d+(?:[.,]\d+)?)\s*[-–]\s*(\d+(?:[.,]\d+)?)', 1), ',', '.') AS DOUBLE)
              + TRY_CAST(replace(regexp_extract(lower(r2.price_range), '(\d+(?:[.,]\d+)?)\s*[-–]\s*(\d+(?:[.,]\d+)?)', 2), ',', '.') AS DOUBLE)) / 2
          WHEN regexp_matches(lower(coalesce(r2.price_range, '')), 'm[aá]s de\s*(\d+(?:[.,]\d+)?)')
          THEN 1.125 * TRY_CAST(replace(regexp_extract(lower(r2.price_range), 'm[aá]s de\s*(\d+(?:[.,]\d+)?)', 1), ',', '.') AS DOUBLE) END AS price_mid
      FROM u JOIN (SELECT substr(platform, 1, 2) || '_' || source_review_id AS review_id, price_range FROM reviews) r2 USING (review_id)),
m AS (SELECT platform, CAST(date_trunc('month', review_date) AS DATE) AS month, sentiment_source AS label, count(*) AS n FROM p GROUP BY 1, 2, 3)
SELECT 'month' AS kind, platform, month, label, n, n::DOUBLE / sum(n) OVER (PARTITION BY platform, month) AS share,
       CAST(NULL AS DOUBLE) AS reply_rate, CAST(NULL AS DOUBLE) AS mean_price FROM m
UNION ALL
SELECT 'label', 'all', NULL, sentiment_source, count(*), NULL, avg(CASE WHEN owner_response IS NOT NULL THEN 1.0 ELSE 0.0 END), avg(price_mid)
FROM p GROUP BY sentiment_source

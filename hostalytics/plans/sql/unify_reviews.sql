-- Both review platforms in one schema, with parsed fields and duplicates removed.
WITH r AS (
  SELECT substr(platform, 1, 2) || '_' || source_review_id AS review_id, platform, venue_id, author, rating,
         coalesce(review_date, CAST(scraped_on - CAST(
           CASE WHEN regexp_extract(lower(trim(coalesce(review_date_relative, ''))), 'hace\s+(\d+|un|una)\s+', 1) IN ('un', 'una') THEN 1
                ELSE TRY_CAST(nullif(regexp_extract(lower(trim(coalesce(review_date_relative, ''))), 'hace\s+(\d+|un|una)\s+', 1), '') AS INTEGER) END
           * CASE WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+d[ií]as?') THEN 1
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+semanas?') THEN 7
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+mes(es)?') THEN 30
                  WHEN regexp_matches(lower(coalesce(review_date_relative, '')), 'hace\s+(\d+|un|una)\s+a[ñn]os?') THEN 365 END
           AS INTEGER) AS DATE)) AS review_date,
         contains(profile_detail, 'Local Guide') AS is_local_guide,
         TRY_CAST(nullif(regexp_extract(profile_detail, '(\d+)\s*(reseñas?|contribuci[oó]n(es)?)', 1), '') AS BIGINT) AS author_n_reviews,
         TRY_CAST(nullif(regexp_extract(profile_detail, '(\d+)\s*fotos?', 1), '') AS BIGINT) AS author_n_photos,
         coalesce(TRY_CAST(nullif(replace(regexp_extract(lower(coalesce(price_range, '')), '(\d+(?:[.,]\d+)?)\s*[-–]\s*(\d+(?:[.,]\d+)?)', 1), ',', '.'), '') AS DOUBLE),
                  TRY_CAST(nullif(replace(regexp_extract(lower(coalesce(price_range, '')), 'm[aá]s de\s*(\d+(?:[.,]\d+)?)', 1), ',', '.'), '') AS DOUBLE)) AS price_min,
         CASE WHEN TRY_CAST(nullif(replace(regexp_extract(lower(coalesce(price_range, '')), '(\d+(?:[.,]\d+)?)\s*[-–]\s*(\d+(?:[.,]\d+)?)', 1), ',', '.'), '') AS DOUBLE) IS NOT NULL
              THEN TRY_CAST(nullif(replace(regexp_extract(lower(coalesce(price_range, '')), '(\d+(?:[.,]\d+)?)\s*[-–]\s*(\d+(?:[.,]\d+)?)', 2), ',', '.'), '') AS DOUBLE)
              ELSE 1.25 * TRY_CAST(nullif(replace(regexp_extract(lower(coalesce(price_range, '')), 'm[aá]s de\s*(\d+(?:[.,]\d+)?)', 1), ',', '.'), '') AS DOUBLE) END AS price_max,
         list_filter(list_transform(string_split(coalesce(dishes, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS dishes,
         review_text, owner_response IS NOT NULL AS owner_responded, sentiment_source
  FROM reviews)
SELECT review_id, platform, venue_id, author, rating, review_date, is_local_guide, author_n_reviews, author_n_photos,
       price_min, price_max, (price_min + price_max) / 2 AS price_mid, dishes, review_text, owner_responded, sentiment_source
FROM (SELECT *, row_number() OVER (PARTITION BY author, review_text ORDER BY review_id) AS rn FROM r) WHERE rn = 1

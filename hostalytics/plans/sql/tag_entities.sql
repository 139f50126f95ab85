-- Staff (whole word) and venue attributes (word prefix) found in each review.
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
n AS (SELECT review_id, venue_id, review_date, trim(regexp_replace(lower(strip_accents(coalesce(review_text, ''))), '[\s ]+', ' ', 'g')) AS t FROM u),
staff AS (SELECT unnest(['Ilvaro', 'Queral', 'Dunia', 'Bastos', 'Marel']) AS entity),
attrs AS (SELECT * FROM (VALUES ('Terraza', '\b(?:terraza)'), ('Ruido', '\b(?:ruido|musica alta)'),
                               ('Espera', '\b(?:espera|tardo|lento|rapido)'), ('Precio', '\b(?:precio|caro|barato)'),
                               ('Racion', '\b(?:racion|cantidad|escaso)'), ('Ambiente', '\b(?:ambiente|decoracion)'),
                               ('Reservas', '\b(?:reserva|lleno|aforo)'), ('Limpieza', '\b(?:limpi|sucio)')) v(entity, pat))
SELECT review_id, venue_id, review_date, 'staff' AS entity_type, s.entity FROM n, staff s
WHERE regexp_matches(n.t, '\b' || lower(s.entity) || '\b')
UNION ALL
SELECT review_id, venue_id, review_date, 'attribute', a.entity FROM n, attrs a WHERE regexp_matches(n.t, a.pat)

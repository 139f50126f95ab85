-- Share of stored assistant answers per provider that name each brand (no competitor list).
WITH a AS (SELECT provider, trim(regexp_replace(lower(strip_accents(response_text)), '[\s ]+', ' ', 'g')) AS t
           FROM assistant_answers WHERE response_text IS NOT NULL),
b AS (SELECT DISTINCT restaurant AS brand, trim(regexp_replace(lower(strip_accents(restaurant)), '[\s ]+', ' ', 'g')) AS nb
      FROM bookings WHERE restaurant IS NOT NULL),
p AS (SELECT provider, count(*) AS n_answers FROM a GROUP BY 1)
SELECT p.provider, b.brand, p.n_answers,
       (SELECT count(*) FROM a WHERE a.provider = p.provider AND nb <> '' AND contains(a.t, b.nb)) AS mentions,
       (SELECT count(*) FROM a WHERE a.provider = p.provider AND nb <> '' AND contains(a.t, b.nb))::DOUBLE / p.n_answers AS share
FROM p, b

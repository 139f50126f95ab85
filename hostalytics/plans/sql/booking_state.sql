-- Latest valid state per booking from the change log.
WITH c AS (SELECT DISTINCT * FROM booking_changes),
v AS (SELECT *, (status IS NULL OR status IN ('pendiente', 'confirmada', 'sentada', 'cancelada', 'no_show'))
                AND (covers IS NULL OR covers > 0) AS base_ok FROM c),
fc AS (SELECT booking_id, min(seq) AS first_create FROM v WHERE op = 'create' AND base_ok GROUP BY 1),
x AS (SELECT v.*, fc.first_create,
             coalesce(base_ok AND fc.first_create IS NOT NULL AND seq >= fc.first_create AND op IN ('create', 'update', 'cancel'), false) AS valid,
             CASE WHEN op = 'cancel' THEN 'cancelada' WHEN op = 'create' THEN coalesce(status, 'pendiente') ELSE status END AS eff_status
      FROM v LEFT JOIN fc USING (booking_id))
SELECT booking_id,
       arg_max(venue_id, seq) FILTER (WHERE valid) AS venue_id,
       arg_max(booking_date, seq) FILTER (WHERE valid AND booking_date IS NOT NULL) AS booking_date,
       arg_max(booking_time, seq) FILTER (WHERE valid AND booking_time IS NOT NULL) AS booking_time,
       arg_max(covers, seq) FILTER (WHERE valid AND covers IS NOT NULL) AS covers,
       arg_max(guest_name, seq) FILTER (WHERE valid AND guest_name IS NOT NULL) AS guest_name,
       arg_max(eff_status, seq) FILTER (WHERE valid AND eff_status IS NOT NULL) AS status,
       arg_max(notes, seq) FILTER (WHERE valid AND notes IS NOT NULL) AS notes,
       arg_min(changed_at, seq) FILTER (WHERE valid AND op = 'create') AS created_at,
       arg_max(changed_at, seq) FILTER (WHERE valid) AS updated_at,
       count(*) FILTER (WHERE valid) AS n_changes, count(*) FILTER (WHERE NOT valid) AS n_rejected
FROM x GROUP BY booking_id HAVING bool_or(first_create IS NOT NULL)

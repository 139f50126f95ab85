-- Events without excluded categories, plus one row per holiday date.
SELECT 'event' AS kind, event_id AS key, venue_id, start_date, coalesce(end_date, start_date) AS end_date,
       event_name AS name, category, suggested_intensity AS intensity,
       coalesce(start_date > coalesce(end_date, start_date), false) AS bad_interval
FROM local_events WHERE NOT coalesce(category IN ('obras'), false)
UNION ALL
SELECT 'holiday', strftime(holiday_date, '%Y-%m-%d'), NULL, holiday_date, holiday_date, arg_min(holiday_name, level), NULL, NULL, false
FROM holidays WHERE is_holiday = 1 GROUP BY holiday_date

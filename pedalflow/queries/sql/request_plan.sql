-- One weather request, and one holiday request per calendar year.
WITH span AS (FROM $trip_date_range)
SELECT
    'weather' AS kind, NULL::INTEGER AS request_year, start_date, end_date,
    41.88::DOUBLE AS latitude, -87.63::DOUBLE AS longitude, 'America/Chicago' AS time_zone, NULL AS country_code
FROM span
UNION ALL
SELECT
    'holidays', unnest(generate_series(year(start_date), year(end_date)))::INTEGER, start_date, end_date,
    NULL, NULL, NULL, 'US'
FROM span

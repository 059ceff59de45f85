-- Whether weather encloses the trips' dates and holidays lie within them.
WITH span AS (
    FROM $trip_date_range
), weather AS (
    FROM span LEFT JOIN (SELECT weather_hour::DATE AS day FROM $clean_weather) ON true
), holidays AS (
    FROM span LEFT JOIN (SELECT holiday_date AS day FROM $clean_holidays) ON true
)
SELECT
    'trips' AS source, start_date AS min_date, end_date AS max_date, true AS ok,
    0::BIGINT AS rows_outside, NULL::BIGINT AS days_missing
FROM span
UNION ALL
SELECT
    'weather', min(day), max(day), coalesce(min(day) <= start_date AND max(day) >= end_date, false),
    count(*) FILTER (day NOT BETWEEN start_date AND end_date),
    end_date - start_date + 1 - count(DISTINCT day) FILTER (day BETWEEN start_date AND end_date)
FROM weather
GROUP BY start_date, end_date
UNION ALL
SELECT
    'holidays', min(day), max(day), coalesce(bool_and(day BETWEEN start_date AND end_date), true),
    count(*) FILTER (day NOT BETWEEN start_date AND end_date), NULL
FROM holidays

-- The trips' temperatures against the weather service's latest, per date.
SELECT
    trip_date,
    count(*) AS trips,
    count(gap) AS compared_trips,
    count(*) FILTER (gap > 1) AS off_trips,
    avg(gap) AS mean_error_c,
    max(gap) AS max_error_c
FROM (
    SELECT trip_date, round(abs(temp_c - temperature_2m), 6) AS gap
    FROM $trips_with_weather LEFT JOIN $refreshed_weather ON weather_time = strftime(trip_hour, '%Y-%m-%dT%H:%M')
)
GROUP BY ALL

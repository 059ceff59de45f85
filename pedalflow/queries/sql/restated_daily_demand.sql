-- The daily mart over the weather as revised since 10 August 2022, compared with the mart before.
WITH entries AS (
    SELECT *, try_cast(left(regexp_extract(
        weather_time,
        '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?) *$', 1), 26) AS TIMESTAMP
    ) AS weather_hour
    FROM $weather_entries
    WHERE fetched_at >= DATE '2022-08-10' AND weather_hour IS NOT NULL
), revised (weather_time, temperature_2m, precipitation, wind_speed_10m, apparent_temperature) AS (
    (
        SELECT DISTINCT ON (weather_hour)
            weather_hour, temperature_2m, precipitation, wind_speed_10m, apparent_temperature
        FROM entries
        ORDER BY weather_hour, fetched_at DESC, response_id DESC, entry_no DESC
    )
    UNION ALL
    SELECT * FROM $clean_weather WHERE weather_hour NOT IN (SELECT weather_hour FROM entries)
), later AS (
    WITH raw_weather AS (SELECT COLUMNS(*)::VARCHAR, NULL::TIMESTAMP AS _ingested_at FROM revised) FROM $daily_demand
)
SELECT
    later.*,
    later.avg_temp_c IS DISTINCT FROM earlier.avg_temp_c
        OR later.total_precip_mm IS DISTINCT FROM earlier.total_precip_mm
        OR later.avg_wind_kmh IS DISTINCT FROM earlier.avg_wind_kmh AS restated
FROM later JOIN $daily_weather AS earlier USING (trip_date)

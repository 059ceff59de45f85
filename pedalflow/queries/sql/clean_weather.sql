-- The reading loaded last for each readable time.
WITH readings (weather_hour, temp_c, precip_mm, wind_kmh, feels_like_c, loaded) AS (
    SELECT
        try_cast(left(regexp_extract(
            weather_time,
            '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?) *$', 1), 26) AS TIMESTAMP),
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS(['temperature_2m', 'precipitation', 'wind_speed_10m', 'apparent_temperature']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE), 'inf'), '-inf'),
        coalesce(_ingested_at, 'infinity')
    FROM raw_weather
)
SELECT DISTINCT ON (weather_hour) * EXCLUDE (loaded)
FROM readings
WHERE weather_hour IS NOT NULL
ORDER BY weather_hour, loaded DESC, temp_c, precip_mm, wind_kmh, feels_like_c

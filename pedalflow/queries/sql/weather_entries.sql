-- One row per position in the hourly arrays of each usable weather response.
WITH bodies AS (
    SELECT response_id, fetched_at, if(json_valid(payload), payload, NULL)::JSON -> '$.hourly' AS hourly
    FROM weather_responses
    WHERE http_status = 200
), arrays AS (
    SELECT
        response_id, fetched_at,
        hourly ->> '$.time[*]' AS times,
        hourly ->> '$.temperature_2m[*]' AS temperatures,
        hourly ->> '$.precipitation[*]' AS amounts,
        hourly ->> '$.wind_speed_10m[*]' AS winds,
        hourly ->> '$.apparent_temperature[*]' AS felt,
        least(len(times), len(temperatures), len(amounts), len(winds), len(felt)) AS n
    FROM bodies
), entries AS (
    SELECT
        response_id, unnest(range(n))::INTEGER AS entry_no, fetched_at,
        unnest(times) AS weather_time,
        unnest(temperatures) AS temperature_2m,
        unnest(amounts) AS precipitation,
        unnest(winds) AS wind_speed_10m,
        unnest(felt) AS apparent_temperature
    FROM arrays
)
SELECT
    response_id, entry_no, fetched_at, weather_time,
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS('^(temperature_2m|precipitation|wind_speed_10m|apparent_temperature)$'),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE), 'inf'), '-inf') AS "\1"
FROM entries
WHERE entry_no IS NOT NULL

-- Riding time in wet and unknown hours, from every trip split over the hours that it touches.
WITH pieces AS (
    SELECT
        ride_id, member_casual, trip_hour,
        date_trunc('second', started_at) AS first_second,
        date_trunc('second', ended_at) AS last_second,
        unnest(generate_series(trip_hour, ended_at, INTERVAL 1 HOUR)) AS weather_hour
    FROM $clean_trips
), timed AS (
    SELECT
        *,
        date_diff('second', greatest(first_second, weather_hour), least(last_second, weather_hour + INTERVAL 1 HOUR))
            AS seconds
    FROM pieces LEFT JOIN $clean_weather USING (weather_hour)
), rides AS (
    SELECT
        ride_id, member_casual, date_trunc('month', trip_hour)::DATE AS trip_month,
        sum(seconds) AS ridden,
        sum(if(precip_mm > 0, seconds, 0)) AS wet,
        sum(if(precip_mm IS NULL, seconds, 0)) AS unread,
        bool_or(weather_hour = trip_hour AND precip_mm <= 0) AS started_dry
    FROM timed
    GROUP BY ALL
)
SELECT
    trip_month, member_casual,
    count(*) AS trips,
    sum(ridden)::BIGINT AS ride_seconds,
    sum(wet)::BIGINT AS wet_seconds,
    sum(unread)::BIGINT AS unknown_seconds,
    count(*) FILTER (wet > 0) AS wet_trips,
    count(*) FILTER (wet > 0 AND started_dry) AS caught_trips
FROM rides
GROUP BY ALL

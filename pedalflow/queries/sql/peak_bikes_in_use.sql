-- One running count of the trips under way, looked at after every start, end and midnight.
WITH trips AS (
    FROM $clean_trips
), events (instant, starts, ends) AS (
    SELECT started_at, 1, 0 FROM trips
    UNION ALL SELECT ended_at, 0, 1 FROM trips
    UNION ALL SELECT unnest(generate_series(trip_date, ended_at::DATE, INTERVAL 1 DAY)), 0, 0 FROM trips
), levels AS (
    SELECT instant, sum(starts) AS begun, sum(sum(starts - ends)) OVER (ORDER BY instant) AS under_way
    FROM events
    GROUP BY instant
)
SELECT
    instant::DATE AS ride_date,
    max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at,
    arg_min(under_way - begun, instant)::BIGINT AS carried_over
FROM levels
GROUP BY ALL
HAVING peak_trips > 0

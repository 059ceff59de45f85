-- Rides, durations and weekend share per rider type. Integer arithmetic rounds every half upwards.
WITH totals AS (
    SELECT
        member_casual,
        count(*) AS n,
        sum(micros) AS all_micros,
        (2 * median(micros))::BIGINT AS middle_micros,
        count(*) FILTER (is_weekend) AS weekend
    FROM (SELECT *, round(trip_duration_min * 1e6)::BIGINT AS micros FROM $clean_trips)
    GROUP BY ALL
)
SELECT
    member_casual,
    n AS total_rides,
    (all_micros + 50000 * n) // (100000 * n) / 10 AS avg_duration_min,
    (middle_micros + 100000) // 200000 / 10 AS median_duration_min,
    (2000 * weekend + n) // (2 * n) / 10 AS pct_weekend_rides
FROM totals

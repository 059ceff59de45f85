-- The three busiest hours of each curve.
SELECT
    member_casual, is_weekend,
    row_number() OVER (PARTITION BY member_casual, is_weekend ORDER BY rides DESC, hour_of_day)::INTEGER AS peak_rank,
    hour_of_day, rides
FROM $hourly_pattern
QUALIFY peak_rank <= 3

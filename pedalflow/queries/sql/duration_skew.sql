-- The gap between each rider type's mean and median duration.
SELECT
    summary.* EXCLUDE (pct_weekend_rides),
    round(avg_duration_min - median_duration_min, 1) AS gap_min,
    100 * avg((trip_duration_min > avg_duration_min)::INTEGER) AS pct_above_avg
FROM $rider_summary AS summary
JOIN $clean_trips AS trips ON summary.member_casual IS NOT DISTINCT FROM trips.member_casual
GROUP BY ALL

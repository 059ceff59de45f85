-- Rides per hour of the day, rider type and weekend flag.
SELECT hour(started_at) AS hour_of_day, member_casual, is_weekend, count(*) AS rides
FROM $clean_trips
GROUP BY ALL
ORDER BY ALL

-- The service's latest entry for each time within the trips' dates.
WITH span AS (FROM $trip_date_range)
SELECT DISTINCT ON (weather_time) * EXCLUDE (response_id, entry_no, fetched_at)
FROM $weather_entries
WHERE left(weather_time, 10) BETWEEN (SELECT start_date::VARCHAR FROM span) AND (SELECT end_date::VARCHAR FROM span)
ORDER BY weather_time, fetched_at DESC, response_id DESC, entry_no DESC

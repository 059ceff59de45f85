-- Rides, riding time and start stations with all subtotals.
SELECT
    grouping(trip_month, member_casual, rideable_type, is_weekend)::INTEGER AS rolled_up,
    trip_month, member_casual, rideable_type, is_weekend,
    count(*) AS rides,
    sum(trip_duration_min) AS total_minutes,
    count(DISTINCT nullif(start_station_id, '')) AS start_stations
FROM (SELECT *, date_trunc('month', trip_date)::DATE AS trip_month FROM $clean_trips)
GROUP BY CUBE (trip_month, member_casual, rideable_type, is_weekend)
HAVING rides > 0

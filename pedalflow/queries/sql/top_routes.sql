-- The ten most ridden routes per month and rider type, with the rides in the opposite direction.
WITH routes AS (
    SELECT
        date_trunc('month', trip_date)::DATE AS trip_month, member_casual, start_station_id, end_station_id,
        count(*) AS rides, avg(trip_duration_min) AS avg_duration_min
    FROM $clean_trips
    WHERE member_casual IN ('member', 'casual') AND start_station_id != '' AND end_station_id != ''
    GROUP BY ALL
), opposite (trip_month, member_casual, end_station_id, start_station_id, return_rides) AS (
    SELECT * EXCLUDE (avg_duration_min) FROM routes
)
SELECT
    trip_month, member_casual,
    row_number() OVER (
        PARTITION BY trip_month, member_casual ORDER BY rides DESC, start_station_id, end_station_id
    )::INTEGER AS route_rank,
    start_station_id, end_station_id, rides, avg_duration_min, coalesce(return_rides, 0) AS return_rides
FROM routes LEFT JOIN opposite USING (trip_month, member_casual, start_station_id, end_station_id)
QUALIFY route_rank <= 10

-- The judged rows with the columns that a clean trip has, and their place among the copies of their ride.
SELECT
    *,
    round(seconds / 60, 6) AS trip_duration_min,
    start_station_name IS NULL AS station_missing,
    start_lat < 41.6 OR start_lat > 42.1 OR start_lng < -88.0 OR start_lng > -87.4 AS geo_bad,
    started_at::DATE AS trip_date,
    date_trunc('hour', started_at) AS trip_hour,
    strftime(started_at, '%a') AS day_of_week,
    day_of_week IN ('Sat', 'Sun') AS is_weekend,
    count(*) OVER (PARTITION BY ride_id) AS copies,
    row_number() OVER (
        PARTITION BY ride_id
        ORDER BY started_at, ended_at, rideable_type, start_station_name, start_station_id, end_station_name,
            end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
    ) AS copy_no
FROM $judged_rows

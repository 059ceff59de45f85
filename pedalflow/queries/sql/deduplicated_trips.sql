-- The first copy of each ride, and how many it has.
SELECT
    ride_id, rideable_type, member_casual, started_at, ended_at, start_station_name, start_station_id,
    end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, copies
FROM $ranked_rows
WHERE copy_no = 1

-- Both ends of every clean trip, where they are at a station.
SELECT *
FROM (
    SELECT
        unnest([start_station_id, end_station_id]) AS station_id,
        unnest([start_station_name, end_station_name]) AS station_name,
        unnest([start_lat, end_lat]) AS lat,
        unnest([start_lng, end_lng]) AS lng,
        unnest([started_at, ended_at]) AS seen_at,
        unnest([true, false]) AS is_departure
    FROM $clean_trips
)
WHERE station_id != ''

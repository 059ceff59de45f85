-- For each trip without a station name, the nearest of all stations within 250 metres.
WITH trips AS (
    FROM $clean_trips WHERE station_missing
), in_reach AS (
    SELECT
        ride_id, station_id, station_name,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(lat - start_lat) / 2) ** 2
            + cos(radians(start_lat)) * cos(radians(lat)) * sin(radians(lng - start_lng) / 2) ** 2)), 2) AS distance_m
    FROM (FROM trips WHERE NOT geo_bad) JOIN $station_directory ON lat BETWEEN start_lat - 0.01 AND start_lat + 0.01
    WHERE distance_m <= 250
)
SELECT DISTINCT ON (trips.ride_id)
    trips.ride_id, station_id, station_name, distance_m,
    if(station_id IS NOT NULL, 'matched', if(NOT geo_bad, 'too_far', 'no_position')) AS outcome
FROM trips LEFT JOIN in_reach ON trips.ride_id IS NOT DISTINCT FROM in_reach.ride_id
ORDER BY trips.ride_id, distance_m, station_id

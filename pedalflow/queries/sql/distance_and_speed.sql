-- Straight-line distance, speed and round trips per rider and bike type.
SELECT
    member_casual, rideable_type,
    count(*) AS trips,
    count(km) AS located_trips,
    avg(km) AS mean_km,
    sum(km) / nullif(sum(trip_duration_min / 60) FILTER (km IS NOT NULL), 0) AS speed_kmh,
    count(*) FILTER (start_station_id = end_station_id AND start_station_id != '') / count(*) AS round_trip_share
FROM (
    SELECT *, CASE
        WHEN NOT geo_bad AND end_lat BETWEEN 41.6 AND 42.1 AND end_lng BETWEEN -88.0 AND -87.4
        THEN 2 * 6371 * asin(sqrt(
            sin(radians(end_lat - start_lat) / 2) ** 2
            + cos(radians(start_lat)) * cos(radians(end_lat)) * sin(radians(end_lng - start_lng) / 2) ** 2))
    END AS km
    FROM $clean_trips
)
GROUP BY ALL

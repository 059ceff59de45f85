-- The routes with at least one trip in a thousand.
SELECT start_station_id, end_station_id, count(*) AS approx_rides, sum(count(*)) OVER ()::BIGINT AS total_trips
FROM $clean_trips
WHERE start_station_id != '' AND end_station_id != ''
GROUP BY start_station_id, end_station_id
QUALIFY approx_rides * 1000 >= total_trips

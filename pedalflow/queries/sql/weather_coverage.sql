-- The hours with trips but without a reading.
WITH weather AS (FROM $clean_weather), trips AS (FROM $clean_trips)
SELECT
    trip_hour,
    count(*) AS trips,
    count(*) / (SELECT count(*) FROM trips) AS share_of_trips,
    trip_hour::DATE NOT IN (SELECT weather_hour::DATE FROM weather) AS whole_day_missing
FROM trips
WHERE trip_hour NOT IN (SELECT weather_hour FROM weather)
GROUP BY trip_hour

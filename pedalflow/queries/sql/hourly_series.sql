-- Member and casual rides with conditions for every hour of the trips' dates.
WITH counts AS (
    SELECT trip_hour, member_casual, count(*) AS rides FROM $clean_trips GROUP BY ALL
), hours AS (
    SELECT unnest(range(min(trip_hour)::DATE, max(trip_hour)::DATE + 1, INTERVAL 1 HOUR)) AS trip_hour FROM counts
)
SELECT
    trip_hour, member_casual, coalesce(rides, 0) AS rides, temp_c, precip_mm, wind_kmh,
    isodow(trip_hour) > 5 AS is_weekend,
    trip_hour::DATE IN (SELECT holiday_date FROM $clean_holidays) AS is_holiday
FROM (SELECT trip_hour, unnest(['member', 'casual']) AS member_casual FROM hours)
LEFT JOIN counts USING (trip_hour, member_casual)
LEFT JOIN $clean_weather ON weather_hour = trip_hour

-- Rides per part of the day with its weather and buckets.
SELECT
    *,
    if(avg_temp_c < 18, if(avg_temp_c < 5, 'cold', 'mild'), 'warm') AS temp_bucket,
    if(total_precip_mm < 2.5, if(total_precip_mm = 0, 'none', 'light'), 'heavy') AS precip_bucket
FROM $daypart_ride_counts JOIN $daypart_weather USING (trip_date, daypart)

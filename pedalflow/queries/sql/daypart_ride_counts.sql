-- Rides per date, rider type and part of the day.
SELECT trip_date, member_casual, is_weekend, daypart, count(*) AS rides FROM $trips_with_daypart GROUP BY ALL

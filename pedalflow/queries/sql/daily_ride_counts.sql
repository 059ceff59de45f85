-- Rides per date and rider type.
SELECT trip_date, member_casual, is_weekend, count(*) AS rides FROM $clean_trips GROUP BY ALL

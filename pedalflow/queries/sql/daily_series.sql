-- Member and casual rides for every one of the trips' dates.
SELECT trip_hour::DATE AS trip_date, member_casual, is_weekend, is_holiday, sum(rides)::BIGINT AS rides
FROM $hourly_series
GROUP BY ALL

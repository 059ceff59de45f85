-- Mean daily rides per rider type and weather bucket.
SELECT
    member_casual, temp_bucket, precip_bucket,
    count(*) AS days,
    sum(rides)::BIGINT AS total_rides,
    avg(rides) AS mean_rides,
    count(*) - count(avg_temp_c + total_precip_mm) AS days_without_weather
FROM $daily_demand
GROUP BY ALL

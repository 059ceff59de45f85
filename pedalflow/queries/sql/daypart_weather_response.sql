-- Mean rides per rider type, part of the day and weather bucket, against dry weather as warm.
SELECT
    member_casual, daypart, temp_bucket, precip_bucket,
    count(*) AS days,
    avg(rides) AS mean_rides,
    avg(rides) / max(avg(rides)) FILTER (precip_bucket = 'none')
        OVER (PARTITION BY member_casual, daypart, temp_bucket) AS ratio_to_dry,
    count(*) - count(avg_temp_c + total_precip_mm) AS days_without_weather
FROM $daypart_demand
GROUP BY member_casual, daypart, temp_bucket, precip_bucket

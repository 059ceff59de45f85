-- Rides in wet hours against the mean of like dry hours.
WITH hours AS (
    SELECT *, avg(rides) FILTER (precip_mm <= 0) OVER (
        PARTITION BY member_casual, strftime(trip_hour, '%Y-%m %H'), is_weekend OR is_holiday
    ) AS expected
    FROM $hourly_series
)
SELECT
    member_casual,
    CASE WHEN hour(trip_hour) < 6 OR hour(trip_hour) = 23 THEN 'overnight'
         WHEN hour(trip_hour) < 12 THEN 'morning'
         WHEN hour(trip_hour) < 18 THEN 'afternoon'
         ELSE 'evening' END AS daypart,
    count(*) AS wet_hours,
    sum(rides)::BIGINT AS wet_rides,
    sum(expected) AS expected_rides,
    sum(rides) / nullif(sum(expected), 0) AS ratio
FROM hours
WHERE precip_mm > 0 AND expected IS NOT NULL
GROUP BY ALL

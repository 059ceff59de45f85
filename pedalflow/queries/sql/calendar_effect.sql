-- Mean daily rides per rider type and kind of day, against workdays.
SELECT
    member_casual, day_kind,
    count(*) AS days,
    sum(rides)::BIGINT AS total_rides,
    avg(rides) AS mean_rides,
    avg(rides) / max(avg(rides)) FILTER (day_kind = 'workday') OVER (PARTITION BY member_casual) AS ratio_to_workday
FROM (SELECT *, if(is_holiday, 'holiday', if(is_weekend, 'weekend', 'workday')) AS day_kind FROM $daily_demand)
GROUP BY member_casual, day_kind

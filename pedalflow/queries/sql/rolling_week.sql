-- Trailing seven-day totals with their growth and share.
WITH weeks AS (
    SELECT
        *,
        if(row_number() OVER by_date >= 7, sum(rides) OVER (by_date ROWS 6 PRECEDING), NULL)::BIGINT AS rides_7d
    FROM $daily_series
    WINDOW by_date AS (PARTITION BY member_casual ORDER BY trip_date)
)
SELECT
    trip_date, member_casual, rides, rides_7d,
    rides_7d / nullif(lag(rides_7d, 7) OVER in_order, 0) AS week_ratio,
    rides_7d / nullif(sum(rides_7d) OVER (PARTITION BY trip_date), 0) AS share_7d,
    sum(rides) OVER in_order::BIGINT AS rides_to_date
FROM weeks
WINDOW in_order AS (PARTITION BY member_casual ORDER BY trip_date)

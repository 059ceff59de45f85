-- Each station's departures by rider type and at commuting times.
SELECT
    start_station_id AS station_id,
    count(*) FILTER (NOT casual) AS member_rides,
    count(*) FILTER (casual) AS casual_rides,
    avg(casual::INTEGER) AS casual_share,
    count(*) FILTER (casual AND commute) AS casual_commutes,
    avg(commute::INTEGER) FILTER (NOT casual) AS member_commute_share,
    avg(commute::INTEGER) FILTER (casual) AS casual_commute_share,
    rank() OVER (ORDER BY casual_commutes DESC)::INTEGER AS commute_rank
FROM (
    SELECT
        start_station_id,
        member_casual = 'casual' AS casual,
        hour(started_at) IN (7, 8, 16, 17) AND NOT (is_weekend OR is_holiday) AS commute
    FROM $trips_with_holidays
    WHERE member_casual IN ('member', 'casual') AND start_station_id != ''
)
GROUP BY start_station_id

-- The dates far above or below the median of like dates within two weeks.
WITH days AS (
    SELECT trip_date, day_off, coalesce(sum(rides), 0)::BIGINT AS rides, avg_temp_c, total_precip_mm
    FROM (SELECT DISTINCT trip_date, is_weekend OR is_holiday AS day_off FROM $daily_series)
    LEFT JOIN $daily_demand USING (trip_date)
    GROUP BY ALL
), compared AS (
    SELECT own.*, median(peer.rides) AS typical_rides, count(*) AS peers
    FROM days AS own
    JOIN days AS peer ON own.day_off = peer.day_off AND abs(own.trip_date - peer.trip_date) BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT
    trip_date, rides, typical_rides, rides / typical_rides AS ratio,
    if(rides > typical_rides, 'high', 'low') AS direction, avg_temp_c, total_precip_mm
FROM compared
WHERE peers >= 4 AND typical_rides > 0 AND abs(rides - typical_rides) >= typical_rides / 2

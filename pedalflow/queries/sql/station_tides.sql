-- Each station's arrivals less departures per part of the day, on average over the dates on which it was used.
WITH events AS (
    SELECT
        station_id, is_departure,
        isodow(seen_at) > 5 AS is_weekend,
        CASE WHEN hour(seen_at) < 6 OR hour(seen_at) = 23 THEN 'overnight'
             WHEN hour(seen_at) < 12 THEN 'morning'
             WHEN hour(seen_at) < 18 THEN 'afternoon'
             ELSE 'evening' END AS daypart,
        count(DISTINCT seen_at::DATE) OVER (PARTITION BY station_id, is_weekend) AS active_days
    FROM $station_sightings
)
SELECT
    station_id, is_weekend, daypart, active_days,
    count(*) FILTER (is_departure) AS departures,
    count(*) FILTER (NOT is_departure) AS arrivals,
    (arrivals - departures) / active_days AS net_per_day
FROM events
GROUP BY station_id, is_weekend, daypart, active_days

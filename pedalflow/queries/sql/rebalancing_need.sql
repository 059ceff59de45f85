-- The extremes of each station's running balance on each date.
SELECT
    station_id, seen_at::DATE AS flow_date,
    count(*) FILTER (is_departure) AS departures,
    count(*) FILTER (NOT is_departure) AS arrivals,
    arrivals - departures AS net_flow,
    greatest(0, -min(balance))::BIGINT AS bikes_needed,
    greatest(0, max(balance))::BIGINT AS docks_needed
FROM (
    SELECT *, sum(if(is_departure, -1, 1)) OVER (PARTITION BY station_id, seen_at::DATE ORDER BY seen_at) AS balance
    FROM $station_sightings
)
GROUP BY station_id, flow_date

-- The station ids that chains of shared names connect.
WITH RECURSIVE names AS (
    SELECT station_id, nullif(lower(station_name), '') AS name, count(*) FILTER (is_departure) AS departures
    FROM $station_sightings
    GROUP BY ALL
), reached (station_id, other_id) AS (
    SELECT station_id, station_id FROM names
    UNION
    SELECT reached.station_id, onward.station_id
    FROM reached JOIN names ON names.station_id = other_id JOIN names AS onward USING (name)
)
SELECT
    station_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    sum(departures) OVER (PARTITION BY group_id)::BIGINT AS group_departures
FROM (SELECT station_id, min(other_id) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT station_id, sum(departures) AS departures FROM names GROUP BY ALL) USING (station_id)

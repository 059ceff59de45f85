-- Each station's most frequent name, median position, traffic and active times.
SELECT
    station_id,
    first(station_name ORDER BY uses DESC, station_name) FILTER (station_name != '') AS station_name,
    median(lat) FILTER (located) AS lat,
    median(lng) FILTER (located) AS lng,
    count(*) FILTER (is_departure) AS departures,
    count(*) FILTER (NOT is_departure) AS arrivals,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY station_id, station_name) AS uses,
        lat BETWEEN 41.6 AND 42.1 AND lng BETWEEN -88.0 AND -87.4 AS located
    FROM $station_sightings
)
GROUP BY ALL

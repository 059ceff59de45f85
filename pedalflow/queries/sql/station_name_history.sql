-- A version for each change in a station's most frequent name of the day.
WITH daily AS (
    SELECT DISTINCT ON (station_id, valid_from) station_id, seen_at::DATE AS valid_from, station_name
    FROM $station_sightings
    WHERE station_name != ''
    GROUP BY station_id, valid_from, station_name
    ORDER BY station_id, valid_from, count(*) DESC, station_name
), changes AS (
    FROM daily
    QUALIFY station_name IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT
    station_id, row_number() OVER by_date::INTEGER AS version_no, station_name, valid_from,
    lead(valid_from) OVER by_date AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW by_date AS (PARTITION BY station_id ORDER BY valid_from)

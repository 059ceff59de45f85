-- The rides whose typed copies disagree.
WITH versions AS (
    SELECT DISTINCT * FROM $typed_trips
), disagreements AS (
    SELECT ride_id, name, count(*) AS versions
    FROM (SELECT ride_id, coalesce('=' || COLUMNS(* EXCLUDE (ride_id)), 'null') FROM versions)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (ride_id))))
    GROUP BY ALL
    HAVING count(DISTINCT value) > 1
)
SELECT ride_id, copies, versions, files, string_agg(name, ',' ORDER BY name) AS differing_columns, moves_date
FROM disagreements
JOIN (
    SELECT
        ride_id,
        count(*) AS copies,
        count(DISTINCT source_file) AS files,
        count(DISTINCT started_at::DATE) > 1 AS moves_date
    FROM $judged_rows
    GROUP BY ALL
) USING (ride_id)
GROUP BY ALL

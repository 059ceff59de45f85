-- Each load with the first load that holds exactly the same rows.
WITH loads AS (
    SELECT source_file, loaded_at, count(*) AS row_count, list_sort(list(fields)) AS content
    FROM (SELECT source_file, loaded_at, [*COLUMNS(* EXCLUDE (source_file, loaded_at))] AS fields FROM raw_trips)
    GROUP BY ALL
)
SELECT
    source_file, loaded_at, row_count,
    first(source_file) OVER alike AS first_file,
    first(loaded_at) OVER alike AS first_loaded_at,
    row_number() OVER alike > 1 AS is_repeat
FROM loads
WINDOW alike AS (PARTITION BY content ORDER BY loaded_at, source_file)

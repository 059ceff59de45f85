-- Each file's loads, and its rows before and after all but the first load are removed.
SELECT
    source_file,
    count(*) AS loads,
    min(loaded_at) AS kept_loaded_at,
    sum(n)::BIGINT AS rows_before,
    arg_min(n, loaded_at) AS rows_after
FROM (SELECT source_file, loaded_at, count(*) AS n FROM raw_trips GROUP BY ALL)
GROUP BY ALL

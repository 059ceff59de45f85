-- How many ride ids occur how often in each file.
SELECT source_file, copies, count(*) AS n_keys, min(copies) OVER (PARTITION BY source_file) > 1 AS doubled
FROM (SELECT source_file, ride_id, count(*) AS copies FROM raw_trips WHERE ride_id IS NOT NULL GROUP BY ALL)
GROUP BY source_file, copies

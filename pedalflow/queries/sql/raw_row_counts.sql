-- The rows of each raw table.
SELECT 'trips' AS table_name, count(*) AS row_count FROM raw_trips
UNION ALL SELECT 'weather', count(*) FROM raw_weather
UNION ALL SELECT 'holidays', count(*) FROM raw_holidays

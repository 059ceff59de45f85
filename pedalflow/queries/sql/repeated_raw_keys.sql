-- The key values that a raw table holds more than once.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_trips', 'ride_id', ride_id FROM raw_trips
    UNION ALL SELECT 'raw_weather', 'weather_time', weather_time FROM raw_weather
    UNION ALL SELECT 'raw_holidays', 'holiday_date', holiday_date FROM raw_holidays
) AS raw_keys (table_name, column_name, offending_value)
WHERE offending_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1

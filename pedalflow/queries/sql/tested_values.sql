-- Every value of every tested column, as text, with the rows that hold it.
SELECT model, column_name, value, count(*) AS row_count
FROM (
    SELECT
        'stg_trips',
        unnest(['ride_id', 'member_casual', 'trip_hour']),
        unnest([ride_id, member_casual, trip_hour::VARCHAR])
    FROM $clean_trips
    UNION ALL SELECT 'stg_weather', 'weather_hour', weather_hour::VARCHAR FROM $clean_weather
    UNION ALL SELECT 'stg_holidays', 'holiday_date', holiday_date::VARCHAR FROM $clean_holidays
    UNION ALL SELECT 'int_trips_enriched', 'ride_id', ride_id FROM $enriched_trips
    UNION ALL
    SELECT 'fct_daily_demand', unnest(['rides', 'member_casual']), unnest([rides::VARCHAR, member_casual])
    FROM $daily_demand
    UNION ALL
    SELECT
        'fct_daypart_demand',
        unnest(['rides', 'member_casual', 'daypart']),
        unnest([rides::VARCHAR, member_casual, daypart])
    FROM $daypart_demand
    UNION ALL SELECT 'fct_rider_summary', 'member_casual', member_casual FROM $rider_summary
) AS cells (model, column_name, value)
GROUP BY ALL

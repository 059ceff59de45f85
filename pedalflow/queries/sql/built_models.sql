-- The size of every model, and the rides that each mart accounts for.
SELECT layer, table_name, row_count, rides::BIGINT AS rides
FROM (
    SELECT 'staging', 'stg_trips', count(*), NULL FROM $clean_trips
    UNION ALL SELECT 'staging', 'stg_weather', count(*), NULL FROM $clean_weather
    UNION ALL SELECT 'staging', 'stg_holidays', count(*), NULL FROM $clean_holidays
    UNION ALL SELECT 'intermediate', 'int_trips_enriched', count(*), NULL FROM $enriched_trips
    UNION ALL SELECT 'marts', 'fct_daily_demand', count(*), coalesce(sum(rides), 0) FROM $daily_demand
    UNION ALL SELECT 'marts', 'fct_daypart_demand', count(*), coalesce(sum(rides), 0) FROM $daypart_demand
    UNION ALL SELECT 'marts', 'fct_hourly_pattern', count(*), coalesce(sum(rides), 0) FROM $hourly_pattern
    UNION ALL SELECT 'marts', 'fct_rider_summary', count(*), coalesce(sum(total_rides), 0) FROM $rider_summary
) AS sizes (layer, table_name, row_count, rides)

-- The tests that run after every build.
SELECT model, column_name, unnest(tests) AS test, accepted
FROM (VALUES
    ('stg_trips', 'ride_id', ['unique', 'not_null'], NULL),
    ('stg_trips', 'member_casual', ['not_null', 'accepted_values'], ['member', 'casual']),
    ('stg_trips', 'trip_hour', ['not_null'], NULL),
    ('stg_weather', 'weather_hour', ['unique', 'not_null'], NULL),
    ('stg_holidays', 'holiday_date', ['unique', 'not_null'], NULL),
    ('int_trips_enriched', 'ride_id', ['unique', 'not_null'], NULL),
    ('fct_daily_demand', 'rides', ['not_null'], NULL),
    ('fct_daily_demand', 'member_casual', ['accepted_values'], ['member', 'casual']),
    ('fct_daypart_demand', 'rides', ['not_null'], NULL),
    ('fct_daypart_demand', 'daypart', ['accepted_values'], ['morning', 'afternoon', 'evening', 'overnight']),
    ('fct_daypart_demand', 'member_casual', ['accepted_values'], ['member', 'casual']),
    ('fct_rider_summary', 'member_casual', ['unique', 'not_null'], NULL)
) AS declared (model, column_name, tests, accepted)

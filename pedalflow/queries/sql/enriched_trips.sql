-- The clean trips with weather and holidays, without their end stations and coordinates.
SELECT
    ride_id, rideable_type, member_casual, started_at, ended_at, trip_duration_min, trip_date, trip_hour,
    day_of_week, is_weekend, start_station_name, start_station_id, station_missing, geo_bad,
    temp_c, precip_mm, wind_kmh, feels_like_c, holiday_date IS NOT NULL AS is_holiday, holiday_name
FROM $trips_with_weather LEFT JOIN $clean_holidays ON holiday_date = trip_date

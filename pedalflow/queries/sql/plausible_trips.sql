-- The clean trips without their flags and calendar columns.
SELECT * EXCLUDE (station_missing, geo_bad, trip_date, trip_hour, day_of_week, is_weekend) FROM $clean_trips

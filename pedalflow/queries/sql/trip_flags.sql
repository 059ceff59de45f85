-- The flags and calendar columns of each clean trip.
SELECT ride_id, station_missing, geo_bad, trip_date, trip_hour, day_of_week, is_weekend FROM $clean_trips

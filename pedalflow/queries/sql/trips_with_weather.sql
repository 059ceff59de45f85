-- The clean trips with the reading of their start hour.
SELECT * EXCLUDE (weather_hour) FROM $clean_trips LEFT JOIN $clean_weather ON weather_hour = trip_hour

-- One row for each hour in which a trip starts, with its conditions.
SELECT DISTINCT ON (trip_hour) trip_date, daypart, is_holiday, temp_c, precip_mm, wind_kmh, feels_like_c
FROM $trips_with_daypart

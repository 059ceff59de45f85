-- Each trip with the latest complete reading of the three hours up to its start.
SELECT DISTINCT ON (ride_id)
    ride_id, started_at, weather_hour, temp_c, precip_mm, coalesce(weather_hour < trip_hour, false) AS bridged
FROM $clean_trips
LEFT JOIN (SELECT * FROM $clean_weather WHERE temp_c IS NOT NULL AND precip_mm IS NOT NULL)
    ON weather_hour BETWEEN started_at - INTERVAL 3 HOUR AND started_at
ORDER BY ride_id, weather_hour DESC

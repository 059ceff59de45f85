-- The weather of each date over its ridden hours.
SELECT
    trip_date,
    round(avg(temp_c), 6) AS avg_temp_c,
    round(sum(precip_mm), 6) AS total_precip_mm,
    round(avg(wind_kmh), 6) AS avg_wind_kmh,
    is_holiday
FROM $ridden_hours
GROUP BY ALL

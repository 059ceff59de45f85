-- The weather of each part of a date over its ridden hours.
SELECT
    trip_date,
    daypart,
    round(avg(temp_c), 6) AS avg_temp_c,
    round(sum(precip_mm), 6) AS total_precip_mm,
    round(avg(feels_like_c), 6) AS avg_feels_like_c
FROM $ridden_hours
GROUP BY ALL

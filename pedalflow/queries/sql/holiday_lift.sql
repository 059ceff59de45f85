-- Each holiday's rides against the same weekday up to four weeks before and after.
WITH days AS (FROM $daily_series)
SELECT
    holiday_date, holiday.member_casual, holiday_name, holiday.rides,
    count(other.rides)::INTEGER AS baseline_days,
    avg(other.rides) AS baseline_rides,
    any_value(holiday.rides) / nullif(avg(other.rides), 0) AS lift
FROM $clean_holidays
JOIN days AS holiday ON holiday.trip_date = holiday_date
LEFT JOIN days AS other
    ON other.member_casual = holiday.member_casual
    AND abs(other.trip_date - holiday_date) IN (7, 14, 21, 28)
    AND NOT other.is_holiday
GROUP BY ALL

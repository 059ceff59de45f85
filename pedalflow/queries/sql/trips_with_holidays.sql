-- The clean trips with the holiday of their start date.
SELECT * EXCLUDE (holiday_date, holiday_name), holiday_date IS NOT NULL AS is_holiday, holiday_name
FROM $clean_trips LEFT JOIN $clean_holidays ON holiday_date = trip_date

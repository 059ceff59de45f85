-- The holidays within the trips' dates in each year's newest response.
SELECT holiday_date, holiday_name
FROM $sent_holidays JOIN $trip_date_range ON request_year BETWEEN year(start_date) AND year(end_date)
WHERE country_code = 'US' AND recency = 1 AND holiday_date BETWEEN start_date::VARCHAR AND end_date::VARCHAR

-- Every holiday that the service sent, marked if it lies within the trips' dates.
WITH span AS (FROM $trip_date_range)
SELECT
    * EXCLUDE (recency),
    coalesce(
        holiday_date BETWEEN (SELECT start_date::VARCHAR FROM span) AND (SELECT end_date::VARCHAR FROM span), false
    ) AS in_trip_range
FROM $sent_holidays

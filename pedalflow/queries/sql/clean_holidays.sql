-- One name for each readable date.
SELECT day AS holiday_date, min(trim(holiday_name, ' ')) AS holiday_name
FROM (
    SELECT holiday_name, try_cast(regexp_extract(
        holiday_date, '^ *(\d{4}-\d\d-\d\d)([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)? *$', 1) AS DATE) AS day
    FROM raw_holidays
)
WHERE day IS NOT NULL
GROUP BY day

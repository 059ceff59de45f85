-- The holidays of the first half of 2022 in that year's newest response.
SELECT day::VARCHAR AS holiday_date, holiday_name
FROM (
    SELECT holiday_name, try_cast(regexp_extract(
        holiday_date, '^ *(\d{4}-\d\d-\d\d)([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)? *$', 1) AS DATE) AS day
    FROM $sent_holidays
    WHERE country_code = 'US' AND request_year = 2022 AND recency = 1
)
WHERE day BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'

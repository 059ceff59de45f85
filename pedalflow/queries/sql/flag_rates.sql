-- The shares of flagged trips by month and overall.
SELECT
    date_trunc('month', trip_date)::DATE AS trip_month,
    count(*) AS trips,
    avg(station_missing::INTEGER) AS station_missing_rate,
    avg((geo_bad IS TRUE)::INTEGER) AS geo_bad_rate,
    avg((geo_bad IS NULL)::INTEGER) AS geo_unknown_rate
FROM $clean_trips
GROUP BY ROLLUP (trip_month)

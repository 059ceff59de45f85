-- March 2022 from all rows, and every other month as of 1 May 2022.
WITH early_rows AS (
    FROM raw_trips WHERE loaded_at < DATE '2022-05-01'
), earlier AS (
    WITH raw_trips AS (FROM early_rows) FROM $daily_demand
)
SELECT * FROM earlier WHERE strftime(trip_date, '%Y-%m') != '2022-03'
UNION ALL
SELECT * FROM $daily_demand WHERE strftime(trip_date, '%Y-%m') = '2022-03'

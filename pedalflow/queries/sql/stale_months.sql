-- The months whose daily counts as of 1 May 2022 differ from those of all rows.
WITH early_rows AS (
    FROM raw_trips WHERE loaded_at < DATE '2022-05-01'
), earlier AS (
    WITH raw_trips AS (FROM early_rows) FROM $daily_ride_counts
), compared AS (
    SELECT
        coalesce(earlier.trip_date, later.trip_date) AS day,
        coalesce(earlier.rides, 0) AS stored,
        coalesce(later.rides, 0) AS due
    FROM earlier FULL JOIN $daily_ride_counts AS later
        ON earlier.trip_date = later.trip_date AND earlier.member_casual IS NOT DISTINCT FROM later.member_casual
)
SELECT
    date_trunc('month', day)::DATE AS trip_month,
    count(DISTINCT day) FILTER (stored != due) AS stale_dates,
    sum(stored)::BIGINT AS rides_built,
    sum(due)::BIGINT AS rides_now
FROM compared
GROUP BY ALL
HAVING stale_dates > 0

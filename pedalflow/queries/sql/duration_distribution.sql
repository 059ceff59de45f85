-- Exact percentiles of the trips' seconds, and the trips beyond the upper fence.
SELECT
    member_casual, rideable_type, is_weekend,
    count(*) AS trips,
    quantile_cont(seconds, 0.25) AS p25_sec,
    quantile_cont(seconds, 0.5) AS p50_sec,
    quantile_cont(seconds, 0.75) AS p75_sec,
    quantile_cont(seconds, 0.95) AS p95_sec,
    quantile_cont(seconds, 0.99) AS p99_sec,
    max(seconds) AS max_sec,
    count(*) FILTER (seconds > fence) AS long_outliers
FROM (
    SELECT *, 2.5 * quantile_cont(seconds, 0.75) OVER kind - 1.5 * quantile_cont(seconds, 0.25) OVER kind AS fence
    FROM (SELECT *, round(trip_duration_min * 60)::BIGINT AS seconds FROM $clean_trips)
    WINDOW kind AS (PARTITION BY member_casual, rideable_type, is_weekend)
)
GROUP BY ALL

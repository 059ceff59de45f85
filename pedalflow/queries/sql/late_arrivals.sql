-- Raw rows by the month in which they were ridden and the month in which they were loaded.
SELECT
    *,
    sum(row_count) OVER (PARTITION BY trip_month ORDER BY load_month)
        / sum(row_count) OVER (PARTITION BY trip_month) AS cumulative_share
FROM (
    SELECT
        date_trunc('month', started_at)::DATE AS trip_month,
        date_trunc('month', loaded_at)::DATE AS load_month,
        count(*) AS row_count,
        max(loaded_at::DATE - started_at::DATE)::INTEGER AS max_delay_days
    FROM $judged_rows
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)

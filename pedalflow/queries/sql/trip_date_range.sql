-- The first and last date of all readable starts.
SELECT
    min(started_at)::DATE AS start_date,
    max(started_at)::DATE AS end_date,
    count(started_at) AS readable_rows,
    count(*) - readable_rows AS unreadable_rows
FROM $judged_rows

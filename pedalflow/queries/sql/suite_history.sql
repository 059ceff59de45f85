-- The test results as of 1 February 2022, as of 1 May 2022 and for all rows.
WITH first_rows AS (
    FROM raw_trips WHERE loaded_at < DATE '2022-02-01'
), second_rows AS (
    FROM raw_trips WHERE loaded_at < DATE '2022-05-01'
), runs AS (
    (WITH raw_trips AS (FROM first_rows) SELECT 1 AS run_id, * FROM $suite_results)
    UNION ALL (WITH raw_trips AS (FROM second_rows) SELECT 2, * FROM $suite_results)
    UNION ALL (SELECT 3, * FROM $suite_results)
)
SELECT
    *,
    lag(failures) OVER by_run AS previous_failures,
    NOT passed AND lag(passed, 1, true) OVER by_run AS newly_failing
FROM runs
WINDOW by_run AS (PARTITION BY model, column_name, test ORDER BY run_id)

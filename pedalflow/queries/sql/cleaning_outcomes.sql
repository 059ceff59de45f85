-- What cleaning does with the raw rows.
SELECT
    if(copy_no > 1, 'duplicate', coalesce(defect, 'kept')) AS outcome,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM raw_trips) AS share
FROM $ranked_rows
GROUP BY outcome

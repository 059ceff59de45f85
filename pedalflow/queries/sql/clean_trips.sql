-- The rides whose first copy breaks no rule.
SELECT * EXCLUDE (source_file, loaded_at, seconds, defect, copies, copy_no)
FROM $ranked_rows
WHERE copy_no = 1 AND defect IS NULL

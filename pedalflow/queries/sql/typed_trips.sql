-- Every raw trip row with typed columns. source_file and loaded_at are left out.
SELECT * EXCLUDE (source_file, loaded_at, seconds, defect) FROM $judged_rows

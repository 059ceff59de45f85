-- The values outside the allowed lists.
SELECT model, column_name, value AS offending_value, row_count
FROM $declared_tests JOIN $tested_values USING (model, column_name)
WHERE test = 'accepted_values' AND NOT list_contains(accepted, value)

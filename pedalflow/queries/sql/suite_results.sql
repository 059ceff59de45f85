-- The failures of each declared test.
SELECT
    model, column_name, test,
    coalesce(sum(CASE
        WHEN value IS NULL THEN if(test = 'not_null', row_count, 0)
        WHEN test = 'unique' AND row_count > 1 THEN 1
        WHEN test = 'accepted_values' AND NOT list_contains(accepted, value) THEN 1
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM $declared_tests LEFT JOIN $tested_values USING (model, column_name)
GROUP BY model, column_name, test

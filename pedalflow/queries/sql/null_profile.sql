-- The nulls of each trip column in the raw, typed and clean trips.
WITH raw (column_name, raw_nulls) AS (
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM raw_trips) UNPIVOT (n FOR name IN (COLUMNS(*)))
), typed (column_name, typed_nulls) AS (
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM $typed_trips) UNPIVOT (n FOR name IN (COLUMNS(*)))
), clean (column_name, clean_nulls) AS (
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM $clean_trips) UNPIVOT (n FOR name IN (COLUMNS(*)))
)
SELECT column_name, raw_nulls, typed_nulls - raw_nulls AS unreadable, clean_nulls, clean_nulls = 0 AS passed
FROM raw JOIN typed USING (column_name) JOIN clean USING (column_name)

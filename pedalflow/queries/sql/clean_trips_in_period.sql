-- The clean trips of January 2022.
SELECT * FROM $clean_trips WHERE trip_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-31'

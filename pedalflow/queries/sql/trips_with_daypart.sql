-- The enriched trips with the part of the day in which they start.
SELECT
    *,
    CASE WHEN hour(started_at) < 6 OR hour(started_at) = 23 THEN 'overnight'
         WHEN hour(started_at) < 12 THEN 'morning'
         WHEN hour(started_at) < 18 THEN 'afternoon'
         ELSE 'evening' END AS daypart
FROM $enriched_trips

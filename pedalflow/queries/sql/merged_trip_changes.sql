-- The difference between the clean trips as of 1 June 2022 and those of all rows.
WITH early_rows AS (
    FROM raw_trips WHERE loaded_at < DATE '2022-06-01'
), earlier AS (
    WITH raw_trips AS (FROM early_rows) FROM $clean_trips
), later AS (
    FROM $clean_trips
)
SELECT
    coalesce(earlier.ride_id, later.ride_id) AS ride_id,
    if(earlier.started_at IS NULL, 'insert', if(later.started_at IS NULL, 'delete', 'update')) AS change_type,
    earlier.started_at AS old_started_at,
    earlier.ended_at AS old_ended_at,
    earlier.member_casual AS old_member_casual,
    later.started_at AS new_started_at,
    later.ended_at AS new_ended_at,
    later.member_casual AS new_member_casual
FROM earlier FULL JOIN later ON earlier.ride_id IS NOT DISTINCT FROM later.ride_id
WHERE earlier IS DISTINCT FROM later

-- Every raw trip row, typed, with its whole seconds and the first cleaning rule that it breaks.
WITH typed AS (
    SELECT
        ride_id,
        rideable_type,
        lower(trim(member_casual, ' ')) AS member_casual,
        try_cast(left(regexp_extract(
            COLUMNS('^(started_at|ended_at)$'),
            '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?) *$', 1), 26) AS TIMESTAMP) AS "\1",
        trim(start_station_name, ' ') AS start_station_name,
        start_station_id,
        trim(end_station_name, ' ') AS end_station_name,
        end_station_id,
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS('^(.*_lat|.*_lng)$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE), 'inf'), '-inf') AS "\1",
        source_file,
        loaded_at
    FROM raw_trips
)
SELECT
    *,
    date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) AS seconds,
    CASE
        WHEN started_at IS NULL THEN 'missing_start'
        WHEN ended_at IS NULL THEN 'missing_end'
        WHEN ended_at <= started_at THEN 'not_after_start'
        WHEN date_trunc('hour', ended_at) > date_trunc('hour', started_at) + INTERVAL 24 HOUR THEN 'too_long'
        WHEN seconds < 60 AND start_station_id IS NOT NULL
            AND (end_station_id IS NULL OR end_station_id = start_station_id) THEN 'false_start'
    END AS defect
FROM typed

-- The hourly curves as shares.
SELECT
    *,
    rides / sum(rides) OVER (PARTITION BY member_casual, is_weekend) AS share_of_curve,
    rides / sum(rides) OVER (PARTITION BY member_casual) AS share_of_rider
FROM $hourly_pattern

-- Pearson's statistic of each feature against the rider type, from the full table of observed counts.
WITH observations AS (
    SELECT
        member_casual,
        unnest(['hour_of_day', 'is_weekend', 'is_holiday', 'duration_band', 'temp_band', 'is_wet']) AS feature,
        unnest([
            hour(started_at), is_weekend::INTEGER, is_holiday::INTEGER,
            (trip_duration_min >= 10)::INTEGER + (trip_duration_min >= 30)::INTEGER,
            (temp_c >= 5)::INTEGER + (temp_c >= 18)::INTEGER, (precip_mm > 0)::INTEGER
        ]) AS level
    FROM $enriched_trips
    WHERE member_casual IN ('member', 'casual')
), cells AS (
    SELECT
        feature, level, unnest(['member', 'casual']) AS rider,
        unnest([count(*) FILTER (member_casual = 'member'), count(*) FILTER (member_casual = 'casual')]) AS n
    FROM observations
    WHERE level IS NOT NULL
    GROUP BY feature, level
), expectations AS (
    SELECT
        *,
        sum(n) OVER (PARTITION BY feature, level) * sum(n) OVER (PARTITION BY feature, rider)
            / sum(n) OVER (PARTITION BY feature) AS expected
    FROM cells
), statistics AS (
    SELECT
        feature,
        coalesce(sum(n), 0)::BIGINT AS trips,
        count(DISTINCT level)::INTEGER AS levels,
        if(levels > 1 AND min(expected) > 0, sum((n - expected) ** 2 / expected), NULL) AS chi_square,
        sqrt(chi_square / trips) AS cramers_v
    FROM unnest(['hour_of_day', 'is_weekend', 'is_holiday', 'duration_band', 'temp_band', 'is_wet']) AS named (feature)
    LEFT JOIN expectations USING (feature)
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(cramers_v, 12) DESC NULLS LAST, feature)::INTEGER AS strength_rank
FROM statistics

"""Approximate aggregations using sketches that can be merged without rescanning the trips."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pedalflow.functions.clock import seconds_to_microminutes
from pedalflow.operators.durations import MICROS, rounded_tenths
from pedalflow.operators.routes import ROUTE, filter_trips_with_route
from pedalflow.operators.trips import duration_seconds, is_known_rider_type, trip_month

# Sketch sizes. These give a rank error of at most 0.0001 for the median, a rank error of about 0.002 for
# KLL quantiles, and a standard error of 0.4% for HLL distinct counts.
MEDIAN_ACCURACY = 10_000
QUANTILE_SKETCH_K = 1600
DISTINCT_SKETCH_LG_K = 16

REPORTED_PERCENTILES = (50, 90, 95)
SUSPECT_ROWS_PER_RIDE = 1.5


def approximate_rider_summary(trips: DataFrame) -> DataFrame:
    """Compute the rider summary in a single aggregation, using an approximate median."""
    ride_count = F.count("*")
    total_duration = F.sum(
        seconds_to_microminutes(duration_seconds()).cast("decimal(18, 0)")
    )
    return trips.groupBy("member_casual").agg(
        ride_count.alias("total_rides"),
        (rounded_tenths(total_duration, ride_count * MICROS) / 10).alias(
            "avg_duration_min"
        ),
        (rounded_tenths(F.count_if("is_weekend") * 100, ride_count) / 10).alias(
            "pct_weekend_rides"
        ),
        F.percentile_approx("trip_duration_min", 0.5, MEDIAN_ACCURACY).alias(
            "approx_median_min"
        ),
    )


def _group_by_month_and_overall(df: DataFrame) -> GroupedData:
    keys = ("member_casual", "trip_month")
    return df.groupingSets([keys, keys[:1]], *keys)


def daily_duration_sketches(trips: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch of trip duration in minutes per date and rider type (member or casual)."""
    return (
        trips.where(is_known_rider_type())
        .groupBy("trip_date", "member_casual")
        .agg(
            F.count("*").alias("trips"),
            F.kll_sketch_agg_double("trip_duration_min", QUANTILE_SKETCH_K).alias(
                "sketch"
            ),
        )
    )


def duration_quantiles(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into percentiles per rider type and month. A null month marks the all-months rollup."""
    merged = _group_by_month_and_overall(sketches.select("*", trip_month())).agg(
        F.sum("trips").alias("trips"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_K).alias("sketch"),
    )
    return merged.withColumns(
        {
            f"p{percentile}_min": F.kll_sketch_get_quantile_double(
                "sketch", F.lit(percentile / 100)
            )
            for percentile in REPORTED_PERCENTILES
        }
    ).drop("sketch")


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch of non-null value combinations, hashed first because the sketch ignores empty strings."""
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return F.hll_sketch_agg(
        F.when(F.expr(all_not_null), F.xxhash64(*columns)), DISTINCT_SKETCH_LG_K
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate distinct routes and start stations per rider type and month. A null month marks the all-months rollup."""
    monthly_sketches = (
        filter_trips_with_route(trips.where(is_known_rider_type()))
        .groupBy("member_casual", trip_month())
        .agg(
            F.count("*").alias("trips"),
            _distinct_sketch(*ROUTE).alias("routes"),
            _distinct_sketch("start_station_id").alias("stations"),
        )
    )
    return _group_by_month_and_overall(monthly_sketches).agg(
        F.sum("trips").alias("trips"),
        _estimate_distinct_count("routes").alias("approx_routes"),
        _estimate_distinct_count("stations").alias("approx_start_stations"),
    )


def distinct_rides(raw_trips: DataFrame) -> DataFrame:
    """Flag likely duplicate loads by comparing each file's row count with its estimated distinct ride count.

    Ride ids are never shuffled. A null source_file marks the total for the whole table.
    """
    file_sketches = raw_trips.groupBy("source_file").agg(
        F.count("ride_id").alias("rows_with_id"),
        _distinct_sketch("ride_id").alias("rides"),
    )
    totals = file_sketches.agg(
        F.lit(None),
        F.expr("coalesce(sum(rows_with_id), 0)"),
        _estimate_distinct_count("rides"),
    )
    return (
        file_sketches.select(
            "source_file",
            "rows_with_id",
            F.hll_sketch_estimate("rides").alias("approx_rides"),
        )
        .union(totals)
        .withColumn(
            "suspect",
            F.expr(
                f"rows_with_id > 0 AND rows_with_id >= {SUSPECT_ROWS_PER_RIDE} * approx_rides"
            ),
        )
    )

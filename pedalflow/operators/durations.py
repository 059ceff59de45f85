"""Exact trip duration statistics.

Cleaned trip durations are whole seconds below 25 hours, so a group of any size has fewer than 90,000 distinct
values. All statistics are computed from a duration histogram, which is partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.clock import seconds_to_microminutes
from pedalflow.operators.ranks import middle_sum, value_at_rank, with_ranks
from pedalflow.operators.trips import duration_seconds

PERCENTILES = (25, 50, 75, 95, 99)
OUTLIER_IQR_FACTOR = 1.5
MICROS = 1_000_000


def rounded_tenths(numerator: Column, denominator: Column) -> Column:
    """Return the quotient of positive integers in tenths, rounded half up.

    Uses decimal arithmetic because floating-point error would round ties incorrectly.
    """
    decimal_type = "decimal(32, 0)"
    return F.call_function(
        "div",
        numerator.cast(decimal_type) * 20 + denominator,
        denominator.cast(decimal_type) * 2,
    )


def duration_rides(trips: DataFrame) -> DataFrame:
    """Count rides by rider type, weekend flag and duration in whole seconds."""
    seconds = duration_seconds().alias("seconds")
    return trips.groupBy("member_casual", "is_weekend", seconds).agg(
        F.count("*").alias("rides")
    )


def _rider_duration_stats(counts: DataFrame) -> DataFrame:
    histogram = counts.withColumns(
        {"value": seconds_to_microminutes(F.col("seconds")), "n": F.col("rides")}
    )
    total_duration = F.sum(F.col("value").cast("decimal(10, 0)") * F.col("n")).over(
        Window.partitionBy("member_casual")
    )
    return (
        with_ranks(histogram, ["member_casual"])
        .withColumn(
            "avg_tenths", rounded_tenths(total_duration, F.col("total") * MICROS)
        )
        .groupBy("member_casual", "total", "avg_tenths")
        .agg(
            rounded_tenths(middle_sum(), F.lit(2 * MICROS)).alias("median_tenths"),
            rounded_tenths(
                F.expr("100 * sum(if(is_weekend, n, 0))"), F.col("total")
            ).alias("weekend_tenths"),
            F.expr(f"sum(if(value * 10 > avg_tenths * {MICROS}, n, 0)) AS above_avg"),
        )
        .selectExpr(
            "member_casual",
            "total AS total_rides",
            "avg_tenths / 10 AS avg_duration_min",
            "median_tenths / 10 AS median_duration_min",
            "weekend_tenths / 10 AS pct_weekend_rides",
            "(avg_tenths - median_tenths) / 10 AS gap_min",
            "100 * above_avg / total AS pct_above_avg",
        )
    )


def rider_summary(counts: DataFrame) -> DataFrame:
    """Return the ride count, mean and exact median minutes, and weekend percentage per rider type.

    `counts` is the output of `duration_rides`.
    """
    return _rider_duration_stats(counts).drop("gap_min", "pct_above_avg")


def duration_skew(counts: DataFrame) -> DataFrame:
    """Return the mean minus the median duration and the percentage of rides above the mean per rider type.

    `counts` is the output of `duration_rides`.
    """
    return _rider_duration_stats(counts).drop("pct_weekend_rides")


def duration_distribution(trips: DataFrame) -> DataFrame:
    """Return interpolated percentiles in seconds and high-outlier counts by rider type, bike type and weekend flag."""
    keys = ["member_casual", "rideable_type", "is_weekend"]
    group_window = Window.partitionBy(*keys)

    def interpolate_percentile(percent: int) -> Column:
        scaled_rank = f"{percent} * (total - 1)"
        lower = value_at_rank(f"{scaled_rank} DIV 100").over(group_window)
        upper = value_at_rank(f"{scaled_rank} DIV 100 + 1").over(group_window)
        return lower + (upper - lower) * F.expr(f"{scaled_rank} % 100") / 100

    percentiles = {
        f"p{percent}_sec": interpolate_percentile(percent) for percent in PERCENTILES
    }
    outlier_threshold = f"p75_sec + {OUTLIER_IQR_FACTOR} * (p75_sec - p25_sec)"
    histogram = trips.groupBy(*keys, duration_seconds().alias("value")).agg(
        F.count("*").alias("n")
    )
    return (
        with_ranks(histogram, keys)
        .withColumns(percentiles)
        .groupBy(*keys, F.col("total").alias("trips"), *percentiles)
        .agg(
            F.max("value").alias("max_sec"),
            F.expr(f"sum(if(value > {outlier_threshold}, n, 0)) AS long_outliers"),
        )
    )

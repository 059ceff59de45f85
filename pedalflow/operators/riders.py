"""Metrics comparing members and casual riders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import bands
from pedalflow.functions.geo import distance_km, in_service_area
from pedalflow.operators.conditions import join_weather_and_holidays
from pedalflow.operators.marts import with_calendar
from pedalflow.operators.trips import has_station, is_known_rider_type
from pedalflow.sources.tables import small_table

# Exclusive upper bounds, in minutes, for short and medium trips.
SHORT_BELOW_MIN = 10
MEDIUM_BELOW_MIN = 30


def peak_hours(hourly_pattern: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` busiest hours per rider type and weekend flag, breaking ties by earliest hour."""
    rank_window = Window.partitionBy("member_casual", "is_weekend").orderBy(
        F.desc("rides"), "hour_of_day"
    )
    rank = F.row_number().over(rank_window).alias("peak_rank")
    ranked = hourly_pattern.select(
        "member_casual", "is_weekend", rank, "hour_of_day", "rides"
    )
    return ranked.where(F.col("peak_rank") <= top_n)


def hourly_share(hourly_pattern: DataFrame) -> DataFrame:
    """Normalize hourly ride counts to shares, so that rider types with different volumes can be compared."""

    def share_within(*keys: str) -> Column:
        return F.col("rides") / F.sum("rides").over(Window.partitionBy(*keys))

    # Apply the coarser window first so the finer one reuses its partitioning and avoids a second shuffle.
    return (
        hourly_pattern.withColumn("share_of_rider", share_within("member_casual"))
        .withColumn("share_of_curve", share_within("member_casual", "is_weekend"))
        .select(*hourly_pattern.columns, "share_of_curve", "share_of_rider")
    )


def distance_and_speed(trips: DataFrame) -> DataFrame:
    """Compute straight-line distance and speed (service area only) and round-trip share per rider and bike type."""
    has_valid_coords = in_service_area("start_lat", "start_lng") & in_service_area(
        "end_lat", "end_lng"
    )
    is_round_trip = has_station("start_station_id") & F.expr(
        "start_station_id = end_station_id"
    )
    return (
        trips.withColumn(
            "km",
            F.when(
                has_valid_coords,
                distance_km("start_lat", "start_lng", "end_lat", "end_lng"),
            ),
        )
        .groupBy("member_casual", "rideable_type")
        .agg(
            F.count("*").alias("trips"),
            F.count("km").alias("located_trips"),
            F.avg("km").alias("mean_km"),
            F.expr(
                "try_divide(sum(km), sum(if(km IS NULL, 0, trip_duration_min)) / 60) AS speed_kmh"
            ),
            (F.count_if(is_round_trip) / F.count("*")).alias("round_trip_share"),
        )
    )


def rider_differentiators(
    trips: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Rank six trip features by the strength of their association with rider type (Cramér's V)."""
    minutes = F.col("trip_duration_min")
    band = (
        F.when(minutes < SHORT_BELOW_MIN, "short")
        .when(minutes < MEDIUM_BELOW_MIN, "medium")
        .otherwise("long")
    )
    counts = (
        trips.where(is_known_rider_type())
        .groupBy("trip_hour", band.alias("duration_band"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("member_casual") == "casual").alias("casual"),
        )
    )
    features = {
        "hour_of_day": F.hour("trip_hour"),
        "is_weekend": F.col("is_weekend"),
        "is_holiday": F.col("is_holiday"),
        "duration_band": F.col("duration_band"),
        "temp_band": F.when(F.isnotnull("temp_c"), bands.temp_bucket("temp_c")),
        "is_wet": F.col("precip_mm") > 0,
    }
    level_counts = (
        join_weather_and_holidays(with_calendar(counts), weather, holidays)
        .select(
            "n",
            "casual",
            *(expr.cast("string").alias(name) for name, expr in features.items())
        )
        .unpivot(["n", "casual"], list(features), "feature", "level")
        .where("level IS NOT NULL")
        .groupBy("feature", "level")
        .agg(F.sum("n").alias("n"), F.sum("casual").alias("casual"))
    )
    # Round before ranking: floating-point summation order can make equal scores differ in their last digits.
    rank_window = Window.orderBy(F.round("cramers_v", 12).desc_nulls_last(), "feature")
    return _association_stats(level_counts, list(features)).withColumn(
        "strength_rank", F.row_number().over(rank_window)
    )


def _association_stats(level_counts: DataFrame, features: list[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V per feature from total (`n`) and `casual` trip counts per level.

    With two rider types, chi-square reduces to the weighted squared deviations of each level's casual share from
    the overall share.
    """
    feature_window = Window.partitionBy("feature")
    chi_square = F.expr(
        "try_divide(sum(n * pow(casual / n - share, 2)), max(share * (1 - share)))"
    )
    all_features = small_table(
        level_counts.sparkSession, [(name,) for name in features], "feature string"
    )
    return (
        level_counts.withColumn(
            "share",
            F.sum("casual").over(feature_window) / F.sum("n").over(feature_window),
        )
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("trips"),
            F.count("level").cast("int").alias("levels"),
            F.when(F.count("level") >= 2, chi_square).alias("chi_square"),
        )
        .withColumn("cramers_v", F.sqrt(F.try_divide("chi_square", "trips")))
    )

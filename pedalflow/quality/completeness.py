"""Trip completeness metrics: missing values and late-arriving data."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import clock
from pedalflow.functions.parsing import parse_time
from pedalflow.operators.trips import (
    TYPED_COLUMNS,
    is_known_rider_type,
    pack_trip,
    rejection_reason,
    trip_month,
    cast_trips,
    unpack_trip,
    filter_valid_trips,
)
from pedalflow.schemas import LOAD_KEY
from pedalflow.sources.tables import small_table


def null_profile(raw_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Count raw nulls, failed casts and nulls remaining after cleaning, for each trip column."""
    raw_columns = {f"raw_{column}": F.col(column) for column in TYPED_COLUMNS}
    raw_counts = _counts_per_column(
        cast_trips(raw_trips.withColumns(raw_columns), *raw_columns),
        raw_nulls=lambda column: f"raw_{column} IS NULL",
        unreadable=lambda column: f"raw_{column} IS NOT NULL AND {column} IS NULL",
    )
    clean_counts = _counts_per_column(
        trips, clean_nulls=lambda column: f"{column} IS NULL"
    )
    return raw_counts.join(clean_counts, "column_name").withColumn(
        "passed", F.col("clean_nulls") == 0
    )


def _counts_per_column(df: DataFrame, **conditions: Callable[[str], str]) -> DataFrame:
    """Return one row per trip column with the count of rows matching each condition, using a single aggregation."""

    def build_counts_struct(column: str) -> Column:
        counts_sql = ", ".join(
            f"count_if({condition(column)}) AS {name}"
            for name, condition in conditions.items()
        )
        return F.expr(f"struct('{column}' AS column_name, {counts_sql})")

    return df.agg(
        F.array(*map(build_counts_struct, TYPED_COLUMNS)).alias("columns")
    ).select(F.inline("columns"))


def flag_rates(trips: DataFrame) -> DataFrame:
    """Return the rates of missing stations and invalid or unknown coordinates, by month and overall (null month)."""
    flags = {
        "station_missing": "station_missing",
        "geo_bad": "geo_bad",
        "geo_unknown": F.isnull("geo_bad"),
    }
    monthly_counts = trips.groupBy(trip_month()).agg(
        F.count("*").alias("trips"),
        *(F.count_if(flag).alias(name) for name, flag in flags.items()),
    )
    # A zero-count row ensures that the overall row exists even when there are no trips.
    zero_count_row = small_table(trips.sparkSession, [(0,)], "trips bigint")
    return (
        monthly_counts.withColumn(
            "trip_month", F.explode(F.array("trip_month", F.lit(None)))
        )
        .unionByName(zero_count_row, allowMissingColumns=True)
        .groupBy("trip_month")
        .agg(
            F.sum("trips").alias("trips"),
            *(
                F.try_divide(F.sum(name), F.sum("trips")).alias(f"{name}_rate")
                for name in flags
            ),
        )
    )


def late_arrivals(raw_trips: DataFrame) -> DataFrame:
    """Count raw rows by trip month and load month, with the cumulative share of each trip month loaded."""
    month_window = Window.partitionBy("trip_month")
    cumulative_share = F.sum("row_count").over(
        month_window.orderBy("load_month")
    ) / F.sum("row_count").over(month_window)
    return (
        raw_trips.select(parse_time("started_at").alias("started_at"), "loaded_at")
        .groupBy(
            clock.month_start("started_at").alias("trip_month"),
            clock.month_start("loaded_at").alias("load_month"),
        )
        .agg(
            F.count("started_at").alias("row_count"),
            F.max(
                F.datediff(clock.date_of("loaded_at"), clock.date_of("started_at"))
            ).alias("max_delay_days"),
        )
        .where("row_count > 0")
        .withColumn("cumulative_share", cumulative_share)
    )


def stale_months(raw_trips: DataFrame, built_on: date) -> DataFrame:
    """Return the months whose daily counts have changed since the marts were built from rows loaded before `built_on`.

    A single shuffle deduplicates each ride both as of the build date and as of now.
    """
    loaded_before_build = F.col("loaded_at") < clock.day_start(built_on)
    ride_versions = (
        cast_trips(raw_trips, "loaded_at")
        .withColumn("copy", pack_trip())
        .groupBy("ride_id")
        .agg(
            F.array(
                F.min(F.when(loaded_before_build, F.col("copy"))), F.min("copy")
            ).alias("then_and_now")
        )
        .select("ride_id", F.posexplode("then_and_now").alias("is_now", "copy"))
    )
    return (
        filter_valid_trips(unpack_trip(ride_versions, "copy", "is_now"), "is_now")
        .groupBy("trip_date", "member_casual")
        .agg(F.sum(1 - F.col("is_now")).alias("built"), F.sum("is_now").alias("now"))
        .groupBy(trip_month())
        .agg(
            F.count_distinct(
                F.when(F.col("built") != F.col("now"), F.col("trip_date"))
            ).alias("stale_dates"),
            F.sum("built").alias("rides_built"),
            F.sum("now").alias("rides_now"),
        )
        .where("stale_dates > 0")
    )


def load_health(raw_trips: DataFrame, threshold_percent: int = 10) -> DataFrame:
    """Count invalid rows per load and flag loads above the alert threshold. Supports batch and streaming input."""
    return (
        cast_trips(raw_trips, *LOAD_KEY)
        .groupBy(*LOAD_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("ride_id")).alias("null_ids"),
            F.count(rejection_reason()).alias("invalid_trips"),
            (F.count("*") - F.count_if(is_known_rider_type())).alias("bad_rider_types"),
            F.count_if(F.isnull("start_station_name")).alias("missing_stations"),
        )
        .withColumn(
            "alert",
            F.expr(
                f"100 * greatest(invalid_trips, bad_rider_types) > {threshold_percent} * row_count"
            ),
        )
    )

"""Metrics for the effect of weather on demand and for riders' exposure to rain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import bands, clock
from pedalflow.functions.clock import SECONDS_PER_HOUR
from pedalflow.operators.conditions import join_weather

_SPAN = ("member_casual", "first_hour", "last_hour")


def _rides_by_bucket(mart: DataFrame, *group_keys: str) -> DataFrame:
    return mart.groupBy(*group_keys, "temp_bucket", "precip_bucket").agg(
        F.count("*").alias("days"),
        F.sum("rides").alias("total_rides"),
        F.avg("rides").alias("mean_rides"),
        F.expr(
            "count_if(avg_temp_c IS NULL OR total_precip_mm IS NULL) AS days_without_weather"
        ),
    )


def weather_response(daily_demand: DataFrame) -> DataFrame:
    """Compute mean daily rides per rider type and weather bucket.

    The mart buckets missing weather as warm and heavy; days_without_weather shows which groups are affected.
    """
    return _rides_by_bucket(daily_demand, "member_casual")


def daypart_weather_response(daypart_demand: DataFrame) -> DataFrame:
    """Compute mean rides per rider type, daypart and weather bucket, and the ratio to same-temperature dry weather."""
    temp_window = Window.partitionBy("member_casual", "daypart", "temp_bucket")
    dry_rides = F.expr("max(if(precip_bucket = 'none', mean_rides, NULL))").over(
        temp_window
    )
    return _rides_by_bucket(daypart_demand, "member_casual", "daypart").select(
        "member_casual",
        "daypart",
        "temp_bucket",
        "precip_bucket",
        "days",
        "mean_rides",
        (F.col("mean_rides") / dry_rides).alias("ratio_to_dry"),
        "days_without_weather",
    )


def matched_rain_effect(hourly_series: DataFrame) -> DataFrame:
    """Compare rides in wet hours with dry hours matched on month, hour of day and day type."""
    baseline_window = Window.partitionBy(
        "member_casual",
        clock.month_start("trip_hour"),
        F.hour("trip_hour"),
        F.expr("is_weekend OR is_holiday"),
    )
    return (
        hourly_series.where("precip_mm IS NOT NULL")
        .withColumn(
            "dry_rides",
            F.expr("avg(if(precip_mm > 0, NULL, rides))").over(baseline_window),
        )
        .where("precip_mm > 0 AND dry_rides IS NOT NULL")
        .groupBy("member_casual", bands.daypart("trip_hour").alias("daypart"))
        .agg(
            F.count("*").alias("wet_hours"),
            F.sum("rides").alias("wet_rides"),
            F.sum("dry_rides").alias("expected_rides"),
        )
        .withColumn("ratio", F.try_divide("wet_rides", "expected_rides"))
    )


def rain_exposure(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate ride time in wet and unknown-weather hours, and trips exposed to rain, by month and rider type.

    Trips that span the same hours share the same weather, so they are pre-aggregated by span. Only the spans
    are exploded into hours and joined to the weather readings.
    """
    spans = (
        join_weather(_explode_spans_by_hour(trips), weather, hour="clock_hour")
        .groupBy(*_SPAN, "trips")
        .agg(
            F.min("clock_hour").alias("trip_hour"),
            F.sum("seconds").alias("ride_seconds"),
            F.expr("sum(if(precip_mm > 0, seconds, 0)) AS wet_seconds"),
            F.expr("sum(if(precip_mm IS NULL, seconds, 0)) AS unknown_seconds"),
            F.expr("max(if(precip_mm > 0, timed_trips, 0)) AS wet_trips"),
            F.expr("bool_or(hour_no = first_hour AND precip_mm <= 0) AS started_dry"),
        )
    )
    measures = ("trips", "ride_seconds", "wet_seconds", "unknown_seconds", "wet_trips")
    return spans.groupBy(
        clock.month_start("trip_hour").alias("trip_month"), "member_casual"
    ).agg(
        *(F.sum(name).alias(name) for name in measures),
        F.expr("sum(if(started_dry, wet_trips, 0)) AS caught_trips"),
    )


def _explode_spans_by_hour(trips: DataFrame) -> DataFrame:
    """Return one row per span and clock hour, with the span's total ride seconds in that hour.

    timed_trips counts the trips that last at least one second, and therefore overlap every hour of their span.
    """
    hour = SECONDS_PER_HOUR
    seconds_sql = f"trips * {hour} - if(hour_no = first_hour, before_start, 0) - if(hour_no = last_hour, after_end, 0)"
    return (
        trips.withColumns(
            {
                "begins": clock.epoch_seconds("started_at"),
                "ends": clock.epoch_seconds("ended_at"),
            }
        )
        .withColumn("first_hour", F.expr(f"floor(begins / {hour})"))
        .withColumn("last_hour", F.expr(f"floor(greatest(begins, ends - 1) / {hour})"))
        .groupBy(*_SPAN)
        .agg(
            F.count("*").alias("trips"),
            F.expr("count_if(ends > begins) AS timed_trips"),
            F.expr(f"sum(begins - first_hour * {hour}) AS before_start"),
            F.expr(f"sum((last_hour + 1) * {hour} - ends) AS after_end"),
        )
        .withColumn("hour_no", F.explode(F.sequence("first_hour", "last_hour")))
        .withColumns(
            {
                "seconds": F.expr(seconds_sql),
                "clock_hour": clock.hour_start(F.col("hour_no")),
            }
        )
    )

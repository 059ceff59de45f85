"""Demand time series: gap filling, trends, holiday effects and anomaly detection.

Inputs are hourly or daily ride counts, so their size is bounded by the date range. Several functions scan their
input more than once; pass a stored table or a materialized DataFrame.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import clock
from pedalflow.operators.conditions import join_weather_and_holidays, join_holidays
from pedalflow.operators.marts import with_calendar
from pedalflow.operators.trips import is_known_rider_type
from pedalflow.schemas import RIDER_TYPES


def build_date_spine(counts: DataFrame) -> DataFrame:
    """Generate one row per date from the earliest to the latest trip_date."""
    date_range = counts.agg(F.expr("sequence(min(trip_date), max(trip_date)) AS dates"))
    return date_range.selectExpr("explode(dates) AS trip_date")


def _fill_missing_counts(counts: DataFrame, spine: DataFrame) -> DataFrame:
    """Return member and casual ride counts for each row of the spine, filling gaps with 0."""
    keys = [*spine.columns, "member_casual"]
    zero_counts = spine.select("*", F.explode(F.lit(list(RIDER_TYPES))), F.lit(0))
    padded_counts = (
        counts.where(is_known_rider_type()).select(*keys, "rides").union(zero_counts)
    )
    return padded_counts.groupBy(*keys).agg(F.sum("rides").alias("rides"))


def _explode_to_neighbour_dates(
    daily: DataFrame, reach: int, step: int = 1
) -> DataFrame:
    """Replicate each row to dates within `reach` days. `distance` is the offset in days, 0 for the original date."""
    exploded = daily.selectExpr(
        "*", f"explode(sequence({-reach}, {reach}, {step})) AS distance"
    )
    return exploded.withColumn("trip_date", F.date_add("trip_date", "distance"))


def _current_day_value(column: str) -> Column:
    return F.expr(f"max(if(distance = 0, {column}, NULL)) AS {column}")


def hourly_series(
    hourly: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build a zero-filled hourly series of member and casual rides, enriched with weather and calendar columns."""
    hour_spine = (
        build_date_spine(hourly)
        # Repartition because the dates are exploded from a single row, and one bad year can produce millions.
        .repartition(hourly.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("trip_date", "explode(sequence(0, 23)) AS hour_of_day")
        .selectExpr(
            "CAST(trip_date AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR * hour_of_day AS trip_hour"
        )
    )
    series = join_weather_and_holidays(
        with_calendar(_fill_missing_counts(hourly, hour_spine)), weather, holidays
    )
    return series.select(
        "trip_hour",
        "member_casual",
        "rides",
        "temp_c",
        "precip_mm",
        "wind_kmh",
        "is_weekend",
        "is_holiday",
    )


def rolling_weekly_rides(counts: DataFrame) -> DataFrame:
    """Return daily rides per rider type with the rolling 7-day total and share, weekly growth and running total."""
    date_window = Window.partitionBy("member_casual").orderBy("trip_date")
    window_7d = date_window.rowsBetween(-6, Window.currentRow)
    return (
        _fill_missing_counts(counts, build_date_spine(counts))
        .withColumn(
            "rides_7d",
            F.when(F.count("*").over(window_7d) == 7, F.sum("rides").over(window_7d)),
        )
        .withColumn(
            "week_ratio",
            F.try_divide("rides_7d", F.lag("rides_7d", 7).over(date_window)),
        )
        .withColumn("rides_to_date", F.sum("rides").over(date_window))
        .withColumn(
            "share_7d",
            F.try_divide(
                "rides_7d", F.sum("rides_7d").over(Window.partitionBy("trip_date"))
            ),
        )
        .select(
            "trip_date",
            "member_casual",
            "rides",
            "rides_7d",
            "week_ratio",
            "share_7d",
            "rides_to_date",
        )
    )


def calendar_effect(daily: DataFrame) -> DataFrame:
    """Compute mean daily rides per rider type on holidays, weekends and workdays from the daily mart."""
    day_type = F.expr(
        "CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END"
    )
    workday_mean = F.expr("max(if(day_kind = 'workday', mean_rides, NULL))").over(
        Window.partitionBy("member_casual")
    )
    return (
        daily.groupBy("member_casual", day_type.alias("day_kind"))
        .agg(
            F.count("*").alias("days"),
            F.sum("rides").alias("total_rides"),
            F.avg("rides").alias("mean_rides"),
        )
        .withColumn("ratio_to_workday", F.col("mean_rides") / workday_mean)
    )


def holiday_lift(
    counts: DataFrame, holidays: DataFrame, baseline_weeks: int = 4
) -> DataFrame:
    """Compare each holiday's rides with the mean of same-weekday non-holidays within `baseline_weeks` either side."""
    daily_counts = join_holidays(
        _fill_missing_counts(counts, build_date_spine(counts)), holidays
    )
    return (
        _explode_to_neighbour_dates(daily_counts, reach=7 * baseline_weeks, step=7)
        .where("is_holiday = (distance = 0)")
        .groupBy(F.col("trip_date").alias("holiday_date"), "member_casual")
        .agg(
            _current_day_value("holiday_name"),
            _current_day_value("rides"),
            F.expr("int(count_if(distance != 0)) AS baseline_days"),
            F.expr("avg(if(distance != 0, rides, NULL)) AS baseline_rides"),
        )
        .where("rides IS NOT NULL")
        .withColumn("lift", F.try_divide("rides", "baseline_rides"))
    )


def detect_anomalous_days(
    daily: DataFrame,
    holidays: DataFrame,
    window_days: int = 14,
    min_peers: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Return dates whose ride count deviates from the peer median by at least the fraction `threshold`.

    A date's peers are the other dates of the same type (workday or day off) within `window_days` either side.
    """
    daily_totals = (
        daily.unionByName(
            build_date_spine(daily).withColumn("rides", F.lit(0)),
            allowMissingColumns=True,
        )
        .groupBy("trip_date")
        .agg(
            F.sum("rides").alias("rides"),
            F.max("avg_temp_c").alias("avg_temp_c"),
            F.max("total_precip_mm").alias("total_precip_mm"),
        )
    )
    is_day_off = F.col("is_holiday") | clock.is_weekend("trip_date")
    is_high = f"rides >= {1 + threshold} * typical_rides"
    is_low = f"rides <= {1 - threshold} * typical_rides"
    return (
        _explode_to_neighbour_dates(
            join_holidays(daily_totals, holidays).withColumn("day_off", is_day_off),
            window_days,
        )
        .groupBy("trip_date", "day_off")
        .agg(
            _current_day_value("rides"),
            _current_day_value("avg_temp_c"),
            _current_day_value("total_precip_mm"),
            F.expr("count_if(distance != 0) AS peers"),
            F.expr("median(if(distance != 0, rides, NULL)) AS typical_rides"),
        )
        .where(
            f"peers >= {min_peers} AND typical_rides > 0 AND ({is_high} OR {is_low})"
        )
        .selectExpr(
            "trip_date",
            "rides",
            "typical_rides",
            "rides / typical_rides AS ratio",
            f"if({is_high}, 'high', 'low') AS direction",
            "avg_temp_c",
            "total_precip_mm",
        )
    )

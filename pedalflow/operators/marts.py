"""Build the demand marts.

Trips are aggregated once, by start hour and rider type, before weather and holidays are joined. The aggregate's
size depends on the date range rather than trip volume, so high-volume dates cost no more than low-volume ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import bands, clock
from pedalflow.operators.conditions import join_weather_and_holidays, join_weather
from pedalflow.operators.trips import duration_seconds, has_station, trip_month

WEATHER_DECIMALS = 6

# Maps each weather measure to its aggregate function and hourly source column.
WEATHER_MEASURES = {
    "avg_temp_c": (F.avg, "temp_c"),
    "total_precip_mm": (F.sum, "precip_mm"),
    "avg_wind_kmh": (F.avg, "wind_kmh"),
    "avg_feels_like_c": (F.avg, "feels_like_c"),
}
DAILY_WEATHER = ("avg_temp_c", "total_precip_mm", "avg_wind_kmh")
DAYPART_WEATHER = ("avg_temp_c", "total_precip_mm", "avg_feels_like_c")
DAILY_GRAIN = ("trip_date", "member_casual", "is_weekend")


def with_calendar(df: DataFrame) -> DataFrame:
    """Add trip_date and is_weekend, derived from trip_hour."""
    return df.withColumns(
        {
            "trip_date": clock.date_of("trip_hour"),
            "is_weekend": clock.is_weekend("trip_hour"),
        }
    )


def with_daypart(df: DataFrame) -> DataFrame:
    """Add daypart, derived from trip_hour. Overnight covers the early hours and the last hour of the same date."""
    return df.withColumn("daypart", bands.daypart("trip_hour"))


def hourly_rides(trips: DataFrame) -> DataFrame:
    """Count rides by trip_hour and rider type, and add the calendar columns."""
    return with_calendar(
        trips.groupBy("trip_hour", "member_casual").agg(F.count("*").alias("rides"))
    )


def daily_rides(trips: DataFrame, *further_keys: str) -> DataFrame:
    """Count rides by date, rider type and any additional grouping keys."""
    return trips.groupBy(*DAILY_GRAIN, *further_keys).agg(F.count("*").alias("rides"))


def _aggregate_demand(
    hourly: DataFrame,
    period_cols: list[str],
    measures: tuple[str, ...],
    *extra_cols: str
) -> DataFrame:
    """Sum rides by period and rider type, aggregating weather over the period's hours that have any ride.

    Each hour has one row per rider type. Only the first contributes to the weather measures, to avoid double counting.
    """
    ordered_window = Window.partitionBy(*period_cols).orderBy("trip_hour")
    period_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weather_exprs = {}
    for measure in measures:
        agg_func, source_col = WEATHER_MEASURES[measure]
        agg_expr = agg_func(F.when(F.col("opens_hour"), F.col(source_col))).over(
            period_window
        )
        weather_exprs[measure] = F.round(agg_expr, WEATHER_DECIMALS)
    keys = list(dict.fromkeys([*DAILY_GRAIN, *period_cols]))
    return (
        hourly.withColumn(
            "opens_hour",
            ~F.lag("trip_hour").over(ordered_window).eqNullSafe(F.col("trip_hour")),
        )
        .withColumns(weather_exprs)
        .groupBy(*keys, *measures, *extra_cols)
        .agg(F.sum("rides").alias("rides"))
        .select(
            *keys,
            "rides",
            *measures,
            *extra_cols,
            bands.temp_bucket("avg_temp_c").alias("temp_bucket"),
            bands.precip_bucket("total_precip_mm").alias("precip_bucket"),
        )
    )


def daily_demand(
    hourly: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Aggregate rides by date and rider type, with daily weather measures, weather buckets and the holiday flag."""
    return _aggregate_demand(
        join_weather_and_holidays(hourly, weather, holidays),
        ["trip_date"],
        DAILY_WEATHER,
        "is_holiday",
    )


def daypart_demand(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate rides by date, rider type and daypart, with weather measures and buckets for each daypart."""
    return _aggregate_demand(
        with_daypart(join_weather(hourly, weather)),
        ["trip_date", "daypart"],
        DAYPART_WEATHER,
    )


def with_previous_rides(daily: DataFrame, previous_daily: DataFrame) -> DataFrame:
    """Add rides_before, the ride count from a previous version of the daily mart, or null for new rows."""
    previous = previous_daily.selectExpr(
        "trip_date AS day", "member_casual AS rider", "rides AS rides_before"
    )
    return daily.join(
        previous, F.expr("trip_date = day AND member_casual <=> rider"), "left"
    ).drop("day", "rider")


def hourly_pattern(hourly: DataFrame) -> DataFrame:
    """Aggregate rides by hour of day, rider type and weekend flag to show commute and leisure patterns.

    There are only 48 rows per rider type, so they are coalesced into one sorted partition to preserve order on write.
    """
    return (
        hourly.groupBy(
            F.hour("trip_hour").cast("long").alias("hour_of_day"),
            "member_casual",
            "is_weekend",
        )
        .agg(F.sum("rides").alias("rides"))
        .coalesce(1)
        .orderBy("hour_of_day", F.asc_nulls_last("member_casual"), "is_weekend")
    )


def demand_rollup(trips: DataFrame) -> DataFrame:
    """Cube rides, total duration and distinct start stations by month, rider type, bike type and weekend flag.

    rolled_up is the grouping id, with one bit per omitted dimension, which distinguishes subtotals from real nulls.
    Trips are pre-aggregated by station, so the cube's 16x row expansion never applies to individual trips.
    """
    dimensions = ("member_casual", "rideable_type", "is_weekend")
    station_id = F.when(
        has_station("start_station_id"), F.col("start_station_id")
    ).alias("station_id")
    station_totals = trips.groupBy(trip_month(), *dimensions, station_id).agg(
        F.count("*").alias("rides"),
        F.sum(clock.seconds_to_microminutes(duration_seconds()).cast("double")).alias(
            "micro_minutes"
        ),
    )
    return (
        station_totals.cube("trip_month", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("rides").alias("rides"),
            (F.sum("micro_minutes") / 1e6).alias("total_minutes"),
            F.count_distinct("station_id").alias("start_stations"),
        )
        .select(
            "rolled_up",
            "trip_month",
            *dimensions,
            "rides",
            "total_minutes",
            "start_stations",
        )
    )

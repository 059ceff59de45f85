"""Coverage and accuracy checks for the weather and holiday data joined to trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions import clock
from pedalflow.operators.conditions import join_weather
from pedalflow.operators.period import Period
from pedalflow.sources.scratch import materialize
from pedalflow.sources.tables import small_table


def _trips_per_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy("trip_hour").agg(F.count("*").alias("trips"))


def weather_coverage(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the hours with trips but no weather reading, flagging those whose entire date has no readings."""
    hourly_counts = materialize(_trips_per_hour(trips))
    covered_dates = weather.select(
        clock.date_of("weather_hour").alias("covered_date")
    ).distinct()
    return (
        hourly_counts.join(weather, F.expr("trip_hour = weather_hour"), "left_anti")
        .join(
            covered_dates, clock.date_of("trip_hour") == F.col("covered_date"), "left"
        )
        .select(
            "trip_hour",
            "trips",
            (F.col("trips") / hourly_counts.agg(F.sum("trips")).scalar()).alias(
                "share_of_trips"
            ),
            F.isnull("covered_date").alias("whole_day_missing"),
        )
    )


def range_alignment(
    period: Period, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Check that weather covers the trip period and that holidays fall within it. Return one row per source."""
    in_period = F.col("day").between(*period)
    min_date = F.min("day")
    max_date = F.max("day")
    rows_outside = F.count_if(~in_period)
    trip_row = small_table(
        weather.sparkSession,
        [("trips", *period, True, 0, None)],
        "source string, min_date date, max_date date, ok boolean, rows_outside bigint, days_missing bigint",
    )
    covers_period = F.coalesce(
        (min_date <= period.start) & (max_date >= period.end), F.lit(False)
    )
    days_missing = (
        (period.end - period.start).days
        + 1
        - F.count_distinct(F.when(in_period, F.col("day")))
    )
    weather_days = weather.select(clock.date_of("weather_hour").alias("day"))
    weather_row = weather_days.agg(
        F.lit("weather"), min_date, max_date, covers_period, rows_outside, days_missing
    )
    holiday_days = holidays.select(F.col("holiday_date").alias("day"))
    holiday_row = holiday_days.agg(
        F.lit("holidays"),
        min_date,
        max_date,
        rows_outside == 0,
        rows_outside,
        F.lit(None),
    )
    return trip_row.union(weather_row).union(holiday_row)


def weather_accuracy(
    trips: DataFrame,
    weather: DataFrame,
    service_weather: DataFrame,
    tolerance_c: float = 1,
) -> DataFrame:
    """Return the daily error of trip temperatures against the latest API values, weighted by trips per hour."""
    reference_temps = service_weather.select("weather_time", "temperature_2m")
    compared_trips_sql = "sum(if(error IS NULL, 0, trips))"
    return (
        join_weather(_trips_per_hour(trips), weather)
        .join(
            reference_temps,
            clock.format_iso_minute("trip_hour") == F.col("weather_time"),
            "left",
        )
        .withColumn("error", F.expr("round(abs(temp_c - temperature_2m), 6)"))
        .groupBy(clock.date_of("trip_hour").alias("trip_date"))
        .agg(
            F.sum("trips").alias("trips"),
            F.expr(f"{compared_trips_sql} AS compared_trips"),
            F.expr(f"sum(if(error > {tolerance_c}, trips, 0)) AS off_trips"),
            F.expr(
                f"try_divide(sum(error * trips), {compared_trips_sql}) AS mean_error_c"
            ),
            F.max("error").alias("max_error_c"),
        )
    )

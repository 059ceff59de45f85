"""Date range of the loaded trips, which determines the weather and holiday data to fetch."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow import city
from pedalflow.functions.clock import date_of
from pedalflow.functions.parsing import parse_time

NO_TRIPS_MESSAGE = "No trip has a readable start time: trips must be loaded first."


class NoTripsError(ValueError):
    """Raised when there are no trips to derive a date range from."""


class Period(NamedTuple):
    """An inclusive date range."""

    start: date
    end: date

    def holds_text(self, date_str: Column) -> Column:
        """Check whether a string column is within the period, comparing lexicographically to yyyy-MM-dd bounds."""
        return date_str.between(self.start.isoformat(), self.end.isoformat())


def start_date_bounds(raw_trips: DataFrame) -> DataFrame:
    """Return one row with the min and max start dates (null if none parse) and the parsed and unparsed row counts."""
    return raw_trips.select(parse_time("started_at").alias("started_at")).selectExpr(
        "CAST(min(started_at) AS DATE) AS start_date",
        "CAST(max(started_at) AS DATE) AS end_date",
        "count(started_at) AS readable_rows",
        "count(*) - count(started_at) AS unreadable_rows",
    )


def trip_date_range(raw_trips: DataFrame) -> DataFrame:
    """Return `start_date_bounds` with a lazily evaluated assertion that at least one start time is parseable."""
    return start_date_bounds(raw_trips).where(
        F.assert_true(F.col("readable_rows") > 0, NO_TRIPS_MESSAGE).isNull()
    )


def get_loaded_period(raw_trips: DataFrame) -> Period:
    """Collect `start_date_bounds` as a `Period`, raising `NoTripsError` if no start time is parseable."""
    return get_covering_period(start_date_bounds(raw_trips))


def get_covering_period(date_ranges: DataFrame) -> Period:
    """Return the period from the earliest start_date to the latest end_date, or raise `NoTripsError` if none exist."""
    start, end = date_ranges.agg(F.min("start_date"), F.max("end_date")).first()
    if start is None:
        raise NoTripsError(NO_TRIPS_MESSAGE)
    return Period(start, end)


def distinct_dates(df: DataFrame, column: str = "trip_date") -> list[date]:
    """Collect the sorted, distinct non-null dates in `column`. The result size is bounded by the date range."""
    return sorted(
        row.day
        for row in df.select(date_of(column).alias("day")).dropna().distinct().collect()
    )


def arrival_batch(raw_trips: DataFrame, num_batches: int) -> Column:
    """Return a zero-based batch index that splits the distinct load times about evenly, earliest first."""
    quantiles = [batch / num_batches for batch in range(1, num_batches)]
    load_times = raw_trips.select("loaded_at").distinct()
    cutoffs = (
        load_times.agg(F.percentile_approx("loaded_at", quantiles)).first()[0]
        if quantiles
        else []
    )
    return sum(
        (
            F.expr(f"int(loaded_at > TIMESTAMP_NTZ '{cutoff}')")
            for cutoff in cutoffs or []
        ),
        F.lit(0),
    )


def build_request_plan(date_range: DataFrame) -> DataFrame:
    """Build the API requests for a date range: one for weather, and one per calendar year for holidays."""
    years_expr = "array_prepend(sequence(year(start_date), year(end_date)), NULL)"
    is_weather = F.isnull("request_year")
    return date_range.selectExpr(
        "start_date", "end_date", f"explode({years_expr}) AS request_year"
    ).select(
        F.when(is_weather, "weather").otherwise("holidays").alias("kind"),
        "request_year",
        "start_date",
        "end_date",
        F.when(is_weather, city.WEATHER_LATITUDE).alias("latitude"),
        F.when(is_weather, city.WEATHER_LONGITUDE).alias("longitude"),
        F.when(is_weather, city.TIME_ZONE).alias("time_zone"),
        F.when(~is_weather, city.COUNTRY_CODE).alias("country_code"),
    )


def mark_in_trip_range(holiday_entries: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Add an in_trip_range flag that is true when the holiday_date string is within the loaded trips' date range."""
    bounds = (
        start_date_bounds(raw_trips)
        .selectExpr("array(string(start_date), string(end_date))")
        .scalar()
    )
    in_range = F.expr(
        "coalesce(holiday_date >= span[0] AND holiday_date <= span[1], false)"
    )
    return (
        holiday_entries.withColumn("span", bounds)
        .withColumn("in_trip_range", in_range)
        .drop("span")
    )

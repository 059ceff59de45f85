"""Staging queries: the cleaned and enriched models and their intermediate steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators import conditions, rejects, trips
from pedalflow.plans.models import Models
from pedalflow.sources.tables import read_input
from pedalflow.sources.warehouse import Warehouse


def typed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and standardise the columns of every raw trip row. Unparseable values become null."""
    return trips.cast_trips(read_input(spark, folder, "raw_trips"))


def deduplicated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the typed trips, keeping each ride's earliest-starting row and its source row count."""
    return trips.deduplicate_trips(typed_trips(spark, folder))


def plausible_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated trips that pass the validity rules, with their duration."""
    return clean_trips(spark, folder).select(*trips.TYPED_COLUMNS, "trip_duration_min")


def trip_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean trip's quality flags and calendar columns."""
    flags = (
        "station_missing",
        "geo_bad",
        "trip_date",
        "trip_hour",
        "day_of_week",
        "is_weekend",
    )
    return clean_trips(spark, folder).select("ride_id", *flags)


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean trip table: one row per ride, with invalid trips dropped and incomplete ones flagged."""
    return Models(spark, folder)["stg_trips"]


def clean_trips_in_period(
    spark: SparkSession,
    folder: str,
    start: date = date(2022, 1, 1),
    end: date = date(2022, 2, 1),
) -> DataFrame:
    """Return the clean trips with a start time in [`start`, `end`), for a small trial build."""
    return trips.clean_trips_between(read_input(spark, folder, "raw_trips"), start, end)


def cleaning_outcomes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the rejected rows to the warehouse and count the raw rows retained and those rejected by each rule."""
    raw_trips = read_input(spark, folder, "raw_trips")
    rejected_trips = Warehouse(spark, output).publish(
        "removed_trips", rejects.get_rejected_rows(raw_trips)
    )
    return rejects.outcome_counts(raw_trips, rejected_trips)


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently loaded weather reading for each timestamp."""
    return Models(spark, folder)["stg_weather"]


def clean_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holiday calendar with one name per date."""
    return Models(spark, folder)["stg_holidays"]


def trips_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join the clean trips to the weather on their start hour."""
    models = Models(spark, folder)
    return conditions.join_weather(models["stg_trips"], models["stg_weather"])


def trips_with_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Join the clean trips to the holiday calendar on their start date."""
    models = Models(spark, folder)
    return conditions.join_holidays(models["stg_trips"], models["stg_holidays"])


def enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the clean trips with weather and holidays without dropping or duplicating rows."""
    return Models(spark, folder)["int_trips_enriched"]


def trips_with_latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each trip to the latest weather reading, with a three-hour lookback to cover short data gaps."""
    models = Models(spark, folder)
    return conditions.join_weather_as_of(models.movements(), models["stg_weather"])

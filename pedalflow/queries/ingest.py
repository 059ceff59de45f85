"""Ingestion queries: raw table statistics, weather and holiday API request plans, and parsed API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pedalflow.functions.parsing import parse_number
from pedalflow.operators import period
from pedalflow.plans import corrections, load, refresh
from pedalflow.schemas import INPUT_SCHEMAS, WEATHER_METRICS
from pedalflow.sources import csv_files, responses
from pedalflow.sources.scratch import scratch_folder
from pedalflow.sources.tables import read_input
from pedalflow.sources.warehouse import Warehouse


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each raw table."""
    return load.raw_row_counts(Warehouse(spark, folder))


def trip_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last date of the loaded trips. Fails if no trip has a parseable start time."""
    return period.trip_date_range(read_input(spark, folder, "raw_trips"))


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather and holiday API requests needed to cover the trip date range."""
    return period.build_request_plan(trip_date_range(spark, folder))


def weather_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid weather API responses to one row per reading."""
    return responses.weather_entries(read_input(spark, folder, "weather_responses"))


def holiday_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid holiday API responses to one row per holiday, flagging those within the trip date range."""
    valid_responses = responses.usable_holiday_responses(
        read_input(spark, folder, "holiday_responses")
    )
    return period.mark_in_trip_range(
        responses.holiday_entries(valid_responses),
        read_input(spark, folder, "raw_trips"),
    )


def refreshed_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite raw_weather with the latest API readings for the trip date range and return them."""
    trip_period = period.get_loaded_period(read_input(spark, folder, "raw_trips"))
    warehouse = Warehouse(spark, output)
    refresh.refresh_weather(
        warehouse, read_input(spark, folder, "weather_responses"), trip_period
    )
    metrics = (parse_number(metric).alias(metric) for metric in WEATHER_METRICS)
    return warehouse.read("raw_weather").select("weather_time", *metrics)


def refreshed_holidays(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite raw_holidays with the latest API calendars for the trip date range and return the table."""
    trip_period = period.get_loaded_period(read_input(spark, folder, "raw_trips"))
    warehouse = Warehouse(spark, output)
    refresh.refresh_holidays(
        warehouse, read_input(spark, folder, "holiday_responses"), trip_period
    )
    return warehouse.read("raw_holidays")


def exported_holidays(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first: date = date(2022, 1, 1),
    last: date = date(2022, 6, 30),
) -> DataFrame:
    """Export the public holidays from `first` through `last` to CSV and return the exported rows."""
    response_log = read_input(spark, folder, "holiday_responses")
    export_path = refresh.export_holidays(
        response_log, period.Period(first, last), output or scratch_folder(spark)
    )
    return csv_files.read_export(spark, export_path, INPUT_SCHEMAS["raw_holidays"])


def repaired_double_loads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write raw_trips without duplicate file loads and return each file's row count before and after."""
    return corrections.repair_double_load(
        Warehouse(spark, output), read_input(spark, folder, "raw_trips")
    )

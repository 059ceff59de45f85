"""Data tests and quality reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators.period import get_loaded_period
from pedalflow.plans.build import check_models, prepare_models_for_tests
from pedalflow.plans.models import Models
from pedalflow.quality import alignment, checks, clock_changes, completeness, duplicates
from pedalflow.queries import staging
from pedalflow.sources.responses import latest_weather, weather_entries
from pedalflow.sources.tables import read_input
from pedalflow.sources.warehouse import Warehouse


def suite_results(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the test suite on the staging, enriched and mart models, and return the failure count per test."""
    return check_models(
        prepare_models_for_tests(Models(spark, folder)), Warehouse(spark, output)
    ).results


def duplicate_raw_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate key values in each raw table."""
    duplicate_keys = checks.offending_values(Models(spark, folder), checks.RAW_KEYS)
    return duplicate_keys.withColumnRenamed("model", "table_name").drop("test")


def unaccepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rider types and dayparts outside the accepted values, with their row counts."""
    accepted_values_checks = [check for check in checks.SUITE if check.accepted]
    return checks.offending_values(
        prepare_models_for_tests(Models(spark, folder)), accepted_values_checks
    ).drop("test")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and unparseable values in every trip column, before and after cleaning."""
    models = Models(spark, folder)
    return completeness.null_profile(models["raw_trips"], models["stg_trips"])


def flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of clean trips missing a station or valid coordinates, by month and overall."""
    return completeness.flag_rates(Models(spark, folder)["stg_trips"])


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late each month's trips arrive, which indicates when its marts are complete."""
    return completeness.late_arrivals(read_input(spark, folder, "raw_trips"))


def stale_months(
    spark: SparkSession, folder: str, built_on: date = date(2022, 5, 1)
) -> DataFrame:
    """Return the months that need a backfill because trips loaded since the marts were built change their counts."""
    return completeness.stale_months(read_input(spark, folder, "raw_trips"), built_on)


def clock_change_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rides whose duration is off by an hour due to a DST transition, and whether they were kept."""
    return clock_changes.dst_affected_rides(staging.deduplicated_trips(spark, folder))


def repeated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Flag loads that exactly duplicate an earlier load, even under a different file name."""
    return duplicates.duplicate_uploads(read_input(spark, folder, "raw_trips"))


def double_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often ride ids are duplicated within each file, and flag files loaded more than once."""
    return duplicates.double_loads(read_input(spark, folder, "raw_trips"))


def conflicting_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rides with conflicting duplicates, where the result depends on which record deduplication keeps."""
    return duplicates.conflicting_duplicates(read_input(spark, folder, "raw_trips"))


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours with trips but no weather reading."""
    models = Models(spark, folder)
    return alignment.weather_coverage(models.movements(), models["stg_weather"])


def range_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Check that weather covers the date range of the loaded trips and that holidays fall within it."""
    models = Models(spark, folder)
    return alignment.range_alignment(
        get_loaded_period(models["raw_trips"]),
        models["stg_weather"],
        models["stg_holidays"],
    )


def weather_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the temperatures joined to trips with the latest values from the weather API."""
    models = Models(spark, folder)
    service_weather = latest_weather(
        weather_entries(read_input(spark, folder, "weather_responses"))
    )
    return alignment.weather_accuracy(
        models.movements(), models["stg_weather"], service_weather
    )

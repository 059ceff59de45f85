"""Replays of the maintenance jobs over a raw table's load history, as recorded in its loaded_at column.

Each replay starts from an empty scratch warehouse and shows what the job would have produced at the time.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.concurrency import run_concurrently
from pedalflow.functions.clock import day_start
from pedalflow.operators.period import arrival_batch
from pedalflow.plans import corrections, history, incremental
from pedalflow.plans.build import prepare_models_for_tests, store_models
from pedalflow.plans.models import CONDITIONS, Models
from pedalflow.quality.checks import run_checks
from pedalflow.sources.warehouse import Layout, Warehouse


def _create_scratch_models(spark: SparkSession, folder: str) -> Models:
    return Models(spark, folder, Warehouse(spark))


def _as_of(models: Models, cutoff: date) -> Models:
    return models.using(
        raw_trips=models["raw_trips"].where(F.col("loaded_at") < day_start(cutoff))
    )


def incremental_daily_demand(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Incrementally update the date-keyed marts with batches of trips in load order and return the daily mart."""
    models = _create_scratch_models(spark, folder)
    store_models(models, CONDITIONS)
    raw_trips = models["raw_trips"]
    batch_id_col = arrival_batch(raw_trips, batches)
    for batch_id in range(batches):
        incremental.update_dated_marts(
            models, raw_trips.where(batch_id_col == batch_id), batch_id
        )
    return models.warehouse.read("fct_daily_demand")


def merged_trip_changes(
    spark: SparkSession, folder: str, cutoff: date = date(2022, 6, 1)
) -> DataFrame:
    """Materialise the clean trips as of the cutoff, merge in all later rows, and return the changed rides."""
    models = _create_scratch_models(spark, folder)
    raw_trips = models["raw_trips"]
    is_later_load = F.col("loaded_at") >= day_start(cutoff)
    incremental.merge_clean_trips(
        models.warehouse, raw_trips.where(~is_later_load), batch_id=0
    )
    return incremental.merge_clean_trips(
        models.warehouse, raw_trips.where(is_later_load), batch_id=1
    ).summary()


def backfilled_daily_demand(
    spark: SparkSession,
    folder: str,
    month: date = date(2022, 3, 1),
    cutoff: date = date(2022, 5, 1),
) -> DataFrame:
    """Materialise the daily mart as of the cutoff, backfill one month from all trips, and return the mart."""
    models = _create_scratch_models(spark, folder)
    store_models(_as_of(models, cutoff), ["fct_daily_demand"], Layout.MONTH)
    corrections.backfill_month(models, month)
    return models.warehouse.read("fct_daily_demand")


def restated_daily_demand(
    spark: SparkSession, folder: str, since: date = date(2022, 8, 10)
) -> DataFrame:
    """Materialise the daily mart, apply weather revisions received since the given date, and flag changed rows."""
    models = _create_scratch_models(spark, folder)
    store_models(models, ["hourly_rides", *CONDITIONS])
    store_models(models, ["fct_daily_demand"], Layout.DAY)
    return corrections.restate_weather(
        models, corrections.weather_revisions(models["weather_responses"], since)
    )


def suite_history(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[date] = (date(2022, 2, 1), date(2022, 5, 1)),
) -> DataFrame:
    """Record data quality test results as of each cutoff and for all trips, and return the run history.

    The last run is recorded twice to simulate a retry. Recording is idempotent, so this adds no rows.
    """
    models = _create_scratch_models(spark, folder)
    states = [*(_as_of(models, cutoff) for cutoff in cutoffs), models]
    runs = list(
        enumerate(
            run_concurrently(
                spark, lambda state: run_checks(prepare_models_for_tests(state)), states
            ),
            start=1,
        )
    )
    for run_id, report in [*runs, runs[-1]]:
        history.record_run(models.warehouse, report.results, run_id)
    return history.read_history(models.warehouse)

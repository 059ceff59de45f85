"""Incrementally update clean trips and marts as batches of raw trips arrive.

Each job records the batch's `Changes` and then applies them to its tables. A table's version stamp identifies the
last batch applied, so replayed batches are skipped. A table that is new, partially updated or since written by
another job gets a full refresh from all the trips this job has processed.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.concurrency import run_concurrently
from pedalflow.functions.clock import is_on_dates
from pedalflow.operators import marts
from pedalflow.operators.period import NO_TRIPS_MESSAGE, NoTripsError, distinct_dates
from pedalflow.plans.build import store_models
from pedalflow.plans.changes import ChangeLog, Changes
from pedalflow.plans.models import (
    CONDITIONS,
    DATED_MARTS,
    MODEL_DEFINITIONS,
    MART_COUNTS,
    MARTS,
    Models,
)
from pedalflow.sources.warehouse import UNFINISHED, Layout, Table, Warehouse

log = logging.getLogger(__name__)


def merge_clean_trips(
    warehouse: Warehouse, raw_trips: DataFrame, batch_id: int
) -> Changes | None:
    """Merge a batch's inserts, updates and deletes into stg_trips. Only affected date partitions are rewritten."""
    changes = ChangeLog(warehouse, "clean_trips").record_batch(raw_trips, batch_id)
    if changes:
        _merge(warehouse, changes)
    return changes


def update_daily_counts(
    warehouse: Warehouse, raw_trips: DataFrame, batch_id: int
) -> Changes | None:
    """Incrementally update daily_ride_counts from a batch."""
    changes = ChangeLog(warehouse, "daily_counts").record_batch(raw_trips, batch_id)
    if changes:
        _add_up(
            warehouse.table("daily_ride_counts"),
            marts.daily_rides,
            changes,
            changes.all_trips,
        )
    return changes


def update_dated_marts(
    models: Models, raw_trips: DataFrame, batch_id: int
) -> Changes | None:
    """Overwrite the daily and daypart mart partitions that a batch affects. `models` supplies the `CONDITIONS`."""
    changes = ChangeLog(models.warehouse, "dated_marts").record_batch(
        raw_trips, batch_id
    )
    hourly = models.warehouse.table("dated_marts_hourly_rides")

    def rewrite_mart(name: str) -> None:
        mart = models.warehouse.table(name, Layout.DAY)
        if changes.follow(mart):
            filtered_models = models.using(
                hourly_rides=hourly.read().where(
                    is_on_dates("trip_date", changes.dates)
                )
            )
            mart.replace_dates(filtered_models[name], changes.dates, changes.after)
        elif mart.stamp != changes.after:
            mart.replace(models.using(hourly_rides=hourly.read())[name], changes.after)

    if changes:
        _add_up(hourly, marts.hourly_rides, changes, changes.all_trips)
        run_concurrently(models.spark, rewrite_mart, DATED_MARTS)
    return changes


def update_models(warehouse: Warehouse) -> None:
    """Update every model from the raw tables, reading only unprocessed trip loads.

    Loads already cleaned by a full build are only added to the change log. The marts and `CONDITIONS` models are
    fully overwritten, since their size is bounded by the date range.
    """
    loads = warehouse.trip_loads
    change_log = ChangeLog(warehouse, "loads")
    if not loads.count():
        raise NoTripsError(NO_TRIPS_MESSAGE)
    logged_id = loads.load_behind(change_log.stamp)
    built_id = loads.load_behind(warehouse.table("stg_trips").stamp)
    for end_id in sorted({logged_id, max(logged_id, built_id), loads.count()} - {0}):
        raw_trips = loads.read(range(logged_id + 1, end_id + 1))
        changes = change_log.record(
            raw_trips, loads.stamp_after(end_id), afresh=not logged_id
        )
        if end_id >= built_id:
            steps = (
                partial(apply_changes, warehouse, changes),
                change_log.index_latest,
            )
            run_concurrently(warehouse.spark, lambda step: step(), steps)
            log.info("The clean trips and their counts have reached load %d", end_id)
        logged_id = end_id

    models = Models.of(warehouse)
    store_models(models, CONDITIONS)
    store_models(models, MARTS)


def apply_changes(warehouse: Warehouse, changes: Changes) -> None:
    """Apply a change set to stg_trips and the aggregate tables that feed the marts."""

    def update_table(name: str) -> None:
        if name == "stg_trips":
            _merge(warehouse, changes)
        else:
            _add_up(
                warehouse.table(name),
                MODEL_DEFINITIONS[name].compute,
                changes,
                warehouse.table("stg_trips").read,
            )

    # Aggregates that need a full refresh are recomputed from stg_trips, so defer them until it is updated.
    deferred = [
        name for name in MART_COUNTS if not changes.follow(warehouse.table(name))
    ]
    run_concurrently(
        warehouse.spark,
        update_table,
        [name for name in ("stg_trips", *MART_COUNTS) if name not in deferred],
    )
    run_concurrently(warehouse.spark, update_table, deferred)


def _merge(warehouse: Warehouse, changes: Changes) -> None:
    """Rewrite the stg_trips partitions with removed rows, and append to insert-only partitions (the common case)."""
    table = warehouse.table("stg_trips", Layout.DAY)
    if changes.follow(table):
        rewrite_dates = distinct_dates(changes.lost)
        needs_rewrite = is_on_dates("trip_date", rewrite_dates)
        if rewrite_dates:
            table.merge(
                changes.gained.where(needs_rewrite),
                changes.lost.select("ride_id"),
                rewrite_dates,
                UNFINISHED,
            )
        table.append(changes.gained.where(~needs_rewrite), changes.after)
    elif table.stamp != changes.after:
        table.replace(changes.all_trips(), changes.after)


def _add_up(
    table: Table,
    count_rides: Callable[[DataFrame], DataFrame],
    changes: Changes,
    all_trips: Callable[[], DataFrame],
) -> None:
    """Apply the change set's ride count deltas to an aggregate table, falling back to a full refresh."""
    if changes.follow(table):
        totals = table.read()
        updated_totals = (
            totals.union(count_rides(changes.gained))
            .union(count_rides(changes.lost).withColumn("rides", -F.col("rides")))
            .groupBy(*totals.drop("rides").columns)
            .agg(F.sum("rides").alias("rides"))
        )
        table.replace(
            updated_totals.where("rides != 0").select(*totals.columns), changes.after
        )
    elif table.stamp != changes.after:
        table.replace(count_rides(all_trips()), changes.after)

"""Backfills and corrections for late-arriving trips, revised weather, bad loads and duplicate file loads."""

import calendar
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.concurrency import run_concurrently
from pedalflow.functions.clock import day_start, is_on_dates
from pedalflow.functions.parsing import parse_time
from pedalflow.operators import marts
from pedalflow.operators.membership import bloom_might_contain
from pedalflow.operators.period import distinct_dates
from pedalflow.operators.trips import clean_trips_between, clean_trips_in_bulk
from pedalflow.plans.build import build_models, store_models
from pedalflow.plans.changes import Changes, compute_ride_changes, pack_trip_versions
from pedalflow.plans.incremental import apply_changes
from pedalflow.plans.models import CONDITIONS, DATED_MARTS, Models
from pedalflow.schemas import LOAD_KEY, WEATHER_METRICS
from pedalflow.sources.responses import latest_weather, weather_entries
from pedalflow.sources.scratch import lookup_table, materialize, materialized
from pedalflow.sources.trip_loads import LOAD_COLUMN, Load
from pedalflow.sources.warehouse import Warehouse

WITHDRAWN_TABLE = "withdrawn_trips"
# Above this many loads, the list of file names is too large to collect and inline in a query plan.
MAX_LISTED_LOADS = 1000


def _require_built(models: Models, *names: str) -> None:
    if missing := [name for name in names if not models.warehouse.holds(name)]:
        raise ValueError(
            f"There is nothing to correct: build {' and '.join(missing)} first."
        )


def _rewrite_dates(filtered_models: Models, dates: Collection[date]) -> None:
    """Overwrite `dates` in the existing dated marts. The models' hourly_rides must be filtered to those dates."""

    def rewrite_mart(name: str) -> None:
        mart = filtered_models.warehouse.table(name)
        if dates and mart.exists():
            mart.replace_dates(filtered_models[name], dates)

    run_concurrently(filtered_models.spark, rewrite_mart, DATED_MARTS)


def backfill_month(models: Models, month: date) -> None:
    """Rebuild the month containing the date `month` in the stored dated marts. Other months are unchanged.

    Deduplication reads the whole raw table, because a duplicate in an earlier month takes precedence. Stored clean
    trips that lack the late-arriving rows are stale, so no later build or query uses them.
    """
    _require_built(models, "fct_daily_demand")
    _, days_in_month = calendar.monthrange(month.year, month.month)
    dates = [month.replace(day=day + 1) for day in range(days_in_month)]
    trips = clean_trips_between(
        models["raw_trips"], dates[0], dates[-1] + timedelta(days=1)
    )
    with materialized(marts.hourly_rides(trips)) as hourly:
        _rewrite_dates(models.using(hourly_rides=hourly), dates)


def weather_revisions(responses: DataFrame, since: date) -> DataFrame:
    """Return the latest weather values fetched on or after `since`, in the stg_weather schema."""
    recent = responses.where(F.col("fetched_at") >= day_start(since))
    entries = weather_entries(recent).withColumn(
        "weather_hour", parse_time("weather_time")
    )
    return latest_weather(entries, key="weather_hour").withColumnsRenamed(
        WEATHER_METRICS
    )


def restate_weather(models: Models, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into the stored stg_weather and rewrite their dates in the stored dated marts.

    Returns the whole daily mart, with `restated` true where a row's weather changed.
    """
    _require_built(models, "stg_weather", "hourly_rides", "fct_daily_demand")
    revisions = materialize(revisions)
    dates = distinct_dates(revisions, "weather_hour")
    mart = models.warehouse.table("fct_daily_demand")
    measures = F.struct(*marts.DAILY_WEATHER)
    old_weather = materialize(
        mart.read_dates(dates).select("trip_date", measures.alias("before")).distinct()
    )

    store_models(models, list(filter(models.is_stale, CONDITIONS)))
    weather = models.warehouse.table("stg_weather")
    weather.merge(revisions, revisions.select("weather_hour"), dates)
    with materialized(
        models["hourly_rides"].where(is_on_dates("trip_date", dates))
    ) as hourly:
        _rewrite_dates(
            models.using(hourly_rides=hourly, stg_weather=weather.read()), dates
        )

    is_restated = F.isnotnull("before") & ~measures.eqNullSafe(F.col("before"))
    return (
        mart.read()
        .join(old_weather, "trip_date", "left")
        .withColumn("restated", is_restated)
        .drop("before")
    )


def _load_pushdown_filter(loads: DataFrame) -> Column:
    """Return a predicate matching at least these loads' rows. Unlike a join, it enables Parquet page skipping."""
    files = [load.source_file for load in loads.take(MAX_LISTED_LOADS + 1)]
    return (
        F.col("source_file").isin(files)
        if len(files) <= MAX_LISTED_LOADS
        else F.lit(True)
    )


def withdraw_loads(warehouse: Warehouse, loads: DataFrame) -> None:
    """Move the rows of the given loads from raw_trips to withdrawn_trips, and correct the clean trips and marts.

    `loads` has source_file and loaded_at. Each affected ride is deduplicated and validated again from its remaining
    rows. The files stay in the load manifest, so later runs do not reload them.
    """
    trip_loads = warehouse.trip_loads
    archive = warehouse.log(WITHDRAWN_TABLE)
    version = trip_loads.editions.current()
    bad_loads = lookup_table(
        loads.select(*LOAD_KEY, F.lit(True).alias("faulty")).distinct()
    )
    lines = trip_loads.lines().drop(LOAD_COLUMN).join(bad_loads, list(LOAD_KEY), "left")
    is_withdrawn = F.expr("faulty IS NOT NULL AND reason IS NULL")
    if archive.put(
        version.edition,
        lines.where(_load_pushdown_filter(bad_loads) & is_withdrawn).drop(
            "faulty", "line_text", "reason"
        ),
    ):
        withdrawn = archive.read_batch(version.edition)
        trip_loads.replace(
            [Load(lines.where(~is_withdrawn).drop("faulty"), trip_loads.files())]
        )
        # Bloom filter false positives are harmless: those rides keep all their rows and produce no change.
        maybe_affected = bloom_might_contain(
            F.col("ride_id"), withdrawn.select("ride_id")
        )
        removed = pack_trip_versions(withdrawn, was=True, stays=False)
        with (
            # The remaining rows are few and are read twice, so materialize them to scan the raw table only once.
            materialized(trip_loads.read().where(maybe_affected)) as remaining,
            materialized(
                compute_ride_changes(
                    removed.union(pack_trip_versions(remaining, was=True, stays=True))
                )
            ) as rides,
        ):
            changes = Changes(
                version.stamp,
                trip_loads.stamp_after(1),
                rides,
                lambda: clean_trips_in_bulk(trip_loads.read()),
            )
            apply_changes(warehouse, changes)
    build_models(Models.of(warehouse), ["marts"])


def repair_double_load(warehouse: Warehouse, raw_trips: DataFrame) -> DataFrame:
    """Write each file's earliest load to raw_trips_repaired and return per-file row counts before and after."""
    file_stats = materialize(
        raw_trips.groupBy(*LOAD_KEY)
        .count()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("loads"),
            F.min("loaded_at").alias("kept_loaded_at"),
            F.sum("count").alias("rows_before"),
        )
    )
    first_loads = file_stats.selectExpr("source_file", "kept_loaded_at AS loaded_at")
    first_load_rows = raw_trips.join(first_loads, list(LOAD_KEY), "left_semi").select(
        *raw_trips.columns
    )
    repaired = warehouse.publish("raw_trips_repaired", first_load_rows)
    return file_stats.join(
        repaired.groupBy("source_file").agg(F.count("*").alias("rows_after")),
        "source_file",
    )

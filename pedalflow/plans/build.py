"""Build the warehouse layer by layer and run its data quality tests.

Staging is materialized, so the expensive deduplication shuffle runs once per build. The enriched trips remain
a view over staging, because they add only two joins to small tables. The intermediate layer also materializes
hourly_rides, the aggregate that feeds three of the four marts.
"""

import logging
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.concurrency import run_concurrently
from pedalflow.plans.models import LAYERS, Models
from pedalflow.quality.checks import Report, run_checks
from pedalflow.sources.warehouse import Layout, Warehouse

log = logging.getLogger(__name__)

_STORED_LAYERS = LAYERS | {"intermediate": ("hourly_rides",)}


def build_models(models: Models, layers: Collection[str] = tuple(LAYERS)) -> None:
    """Build the selected layers in dependency order, rebuilding stale upstream models first."""
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(
            f"Unknown layers {sorted(unknown)}; choose from {list(LAYERS)}."
        )
    remaining = set(layers)
    for layer, names in _STORED_LAYERS.items():
        if to_build := [
            name
            for name in names
            if layer in remaining or (remaining and models.is_stale(name))
        ]:
            store_models(models, to_build)
            models = models.after_storing(to_build)
            log.info("Built %s: %s", layer, ", ".join(to_build))
        remaining.discard(layer)


def store_models(
    models: Models, names: Collection[str], layout: Layout | None = None
) -> None:
    """Overwrite the named models concurrently. They must not depend on each other.

    If the warehouse has its own trip loads, stg_trips is partitioned by date so that merging a later load rewrites
    only the affected partitions.
    """

    def store_model(name: str) -> None:
        is_incremental = name == "stg_trips" and models.warehouse.trip_loads.count()
        stamp = models.stamp(name)
        models.warehouse.table(name, Layout.DAY if is_incremental else layout).replace(
            models.derive(name), stamp
        )

    run_concurrently(models.spark, store_model, names)


def register_views(models: Models) -> None:
    """Register every published model as a temp view of the same name. Call again after a build."""
    for names in LAYERS.values():
        for name in names:
            models[name].createOrReplaceTempView(name)


def prepare_models_for_tests(models: Models) -> Models:
    """If stg_trips is not built, materialize just the columns the tests need so that trips are cleaned only once."""
    if models.is_built("stg_trips"):
        return models
    tested_columns = (
        "ride_id",
        "member_casual",
        "started_at",
        "ended_at",
        "trip_date",
        "trip_hour",
        "is_weekend",
    )
    untested_fields = (
        field
        for field in models["stg_trips"].schema
        if field.name not in tested_columns
    )
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in untested_fields
    }
    return models.using(
        stg_trips=models.stored("stg_trips", *tested_columns).withColumns(null_columns)
    )


def check_models(models: Models, warehouse: Warehouse | None = None) -> Report:
    """Run the declared tests and write test_results to `warehouse`, which defaults to the models' warehouse."""
    report = run_checks(models)
    (warehouse or models.warehouse).table("test_results").replace(
        report.results.coalesce(1)
    )
    if report.passed:
        log.info("The run passed all tests")
    else:
        log.warning(
            "The run failed %d tests: %s",
            len(report.failed),
            ", ".join(map(str, report.failed)),
        )
    return report


def model_sizes(models: Models, with_weather: bool = False) -> DataFrame:
    """Return layer, table_name and row_count for every published model, plus total rides for each mart.

    `with_weather` adds weather_rows, the number of non-null temperatures in models with a temperature column.
    """

    def compute_size(layer: str, name: str) -> DataFrame:
        df = models[name]
        null_long = F.lit(None).cast("long")
        rides_column = "total_rides" if name == "fct_rider_summary" else "rides"
        rides = (
            F.coalesce(F.sum(rides_column), F.lit(0)) if layer == "marts" else null_long
        )
        weather_rows = next(
            (
                F.count(column)
                for column in ("temp_c", "avg_temp_c")
                if column in df.columns
            ),
            null_long,
        )
        return df.agg(F.lit(layer), F.lit(name), F.count("*"), rides, weather_rows)

    sizes = (
        compute_size(layer, name) for layer, names in LAYERS.items() for name in names
    )
    summary = reduce(DataFrame.union, sizes).toDF(
        "layer", "table_name", "row_count", "rides", "weather_rows"
    )
    return summary if with_weather else summary.drop("weather_rows")

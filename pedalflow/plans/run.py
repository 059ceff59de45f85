"""End-to-end pipeline runs, from source files to tested marts.

Every step reads its input from storage and is safe to rerun, so an interrupted run can be completed by
restarting it. Test failures mark a run as failed, but its marts stay published.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.concurrency import run_concurrently
from pedalflow.operators.period import (
    NoTripsError,
    Period,
    get_loaded_period,
    get_covering_period,
)
from pedalflow.plans.build import build_models, check_models, model_sizes
from pedalflow.plans.incremental import update_models
from pedalflow.plans.load import (
    FILES_PER_LOAD,
    CsvFolders,
    load_new_trips,
    raw_row_counts,
    reload_raw,
)
from pedalflow.plans.models import LAYERS, Models
from pedalflow.plans.refresh import (
    Services,
    fetch_responses,
    refresh_holidays,
    refresh_weather,
)
from pedalflow.quality.checks import Report
from pedalflow.sources.tables import read_input
from pedalflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retries:
    """The maximum number of retries for a failed step and the delay between attempts."""

    times: int = 3
    delay_seconds: float = 120

    def run(self, step: Callable, *args):
        """Run the step, retrying on failure. NoTripsError is not retried because it is not transient."""
        for attempt in range(1, self.times + 1):
            try:
                return step(*args)
            except NoTripsError:
                raise
            except Exception as error:
                log.warning(
                    "Attempt %d of %s failed and will be repeated: %s",
                    attempt,
                    step.__name__,
                    error,
                )
                time.sleep(self.delay_seconds)
        return step(*args)


DEFAULT_RETRY_POLICY = Retries()


def run_all(
    warehouse: Warehouse,
    trip_folder: str,
    response_source: str | Services,
    retry_policy: Retries = DEFAULT_RETRY_POLICY,
    incremental: bool = False,
    files_per_load: int = FILES_PER_LOAD,
) -> Report:
    """Load new trip files, refresh weather and holidays for the trip date range, then build and test all models.

    `response_source` is either the API endpoints to call or a folder that already contains the
    weather_responses and holiday_responses logs. An `incremental` run produces the same tables as a full run,
    but cleans only the new trips and merges them in.
    """
    retry_policy.run(load_new_trips, warehouse, trip_folder, files_per_load)
    period = retry_policy.run(stored_period, warehouse)
    refresh_conditions(warehouse, response_source, period, retry_policy)
    if incremental:
        retry_policy.run(update_models, warehouse)
        return retry_policy.run(check_models, Models.of(warehouse))
    return _build_and_test(warehouse, retry_policy)


def rebuild_from_files(
    warehouse: Warehouse,
    folders: CsvFolders,
    retry_policy: Retries = DEFAULT_RETRY_POLICY,
) -> Report:
    """Reload and audit the three raw tables using only CSV folders, then build and test all models."""
    retry_policy.run(reload_raw, warehouse, folders)
    return _build_and_test(warehouse, retry_policy)


def stored_period(warehouse: Warehouse) -> Period:
    """Return the date range of the raw trips, using the warehouse's load metadata when available to avoid a scan."""
    if not warehouse.trip_loads.count():
        return get_loaded_period(Models.of(warehouse)["raw_trips"])
    return get_covering_period(warehouse.trip_loads.files())


def refresh_conditions(
    warehouse: Warehouse,
    response_source: str | Services,
    period: Period,
    retry_policy: Retries = DEFAULT_RETRY_POLICY,
) -> None:
    """Overwrite raw weather and raw holidays concurrently from the API responses for the period."""
    if isinstance(response_source, Services):
        retry_policy.run(fetch_responses, warehouse, response_source, period)
        response_source = warehouse.root
    refresh_steps = {
        "weather_responses": refresh_weather,
        "holiday_responses": refresh_holidays,
    }

    def refresh(table: str) -> None:
        retry_policy.run(
            refresh_steps[table],
            warehouse,
            read_input(warehouse.spark, response_source, table),
            period,
        )

    run_concurrently(warehouse.spark, refresh, refresh_steps)


def _build_and_test(warehouse: Warehouse, retry_policy: Retries) -> Report:
    models = Models.of(warehouse)
    for layer in LAYERS:
        retry_policy.run(build_models, models, [layer])
    return retry_policy.run(check_models, models)


def run_summary(warehouse: Warehouse, report: Report) -> DataFrame:
    """Return one row per raw table and model, with its size and the number of tests run and failed."""
    raw_counts = raw_row_counts(warehouse).selectExpr(
        "'raw' AS layer", "*", "bigint(NULL) AS rides"
    )
    test_counts = report.results.groupBy(F.col("model").alias("table_name")).agg(
        F.count("*").alias("tests_run"),
        F.count_if(~F.col("passed")).alias("tests_failed"),
    )
    return (
        raw_counts.union(model_sizes(Models.of(warehouse)))
        .join(test_counts, "table_name", "left")
        .fillna(0, ["tests_run", "tests_failed"])
        .select(*raw_counts.columns, "tests_run", "tests_failed")
    )

"""Track data quality test results across runs and record alerts for newly failing tests."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.quality.checks import CHECK_KEY
from pedalflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def record_run(
    warehouse: Warehouse, results: DataFrame, run_id: int | None = None
) -> None:
    """Append a run's results to test_history and its newly failing tests to test_alerts. Idempotent per run_id.

    `run_id` defaults to the next sequential id. The history is written last, so a run only counts as
    recorded once its alerts have been written.
    """
    history = warehouse.log("test_history", "run_id")
    recorded_runs = history.batches()
    if run_id in recorded_runs:
        return
    if run_id is None:
        run_id = max(recorded_runs, default=0) + 1
    if earlier_runs := [run for run in recorded_runs if run < run_id]:
        previous_results = history.read_batch(earlier_runs[-1]).selectExpr(
            *CHECK_KEY, "failures AS previous_failures"
        )
        results = results.join(previous_results, list(CHECK_KEY), "left")
    else:
        results = results.withColumn("previous_failures", F.lit(None).cast("long"))
    newly_failing = F.expr("NOT passed AND coalesce(previous_failures, 0) = 0")
    flagged_results = results.withColumn("newly_failing", newly_failing).coalesce(1)

    alerts = flagged_results.where("newly_failing").select(*CHECK_KEY, "failures")
    if alert_count := warehouse.log("test_alerts", "run_id").put(run_id, alerts):
        log.warning("Run %d has %d newly failing tests", run_id, alert_count)
    history.put(run_id, flagged_results)


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return all recorded test results, with run_id as the first column."""
    return (
        warehouse.log("test_history", "run_id")
        .read()
        .selectExpr("run_id", "* EXCEPT (run_id)")
    )

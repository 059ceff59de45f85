"""Streaming data quality checks and alerts for incoming trip loads."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.functions.clock import date_of
from pedalflow.quality.completeness import load_health
from pedalflow.schemas import LOAD_KEY
from pedalflow.sources.scratch import materialized
from pedalflow.sources.warehouse import Layout, Warehouse
from pedalflow.streaming.arrivals import start

log = logging.getLogger(__name__)

CHECKS_TABLE = "load_checks"
ALERTS_TABLE = "load_alerts"


def watch_loads(
    raw_trips: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row of check results per load, and one alert per load with too many invalid rows.

    Spark's state store holds the running counts, one row per load, so a load may span batches and restarts. A batch
    rewrites only the month partitions of the loads that it updates, and logs warnings only for those loads.
    """
    checks = warehouse.table(CHECKS_TABLE, Layout.MONTH)
    alerts = warehouse.table(ALERTS_TABLE, Layout.MONTH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = Observation()
        metric_exprs = F.collect_set(date_of("loaded_at")).alias("dates"), F.count_if(
            "alert"
        ).alias("failing")
        with materialized(batch_df.observe(metrics, *metric_exprs)) as updates:
            dates = metrics.get["dates"]
            unchanged = (
                checks.read_dates(dates).join(updates, list(LOAD_KEY), "anti")
                if checks.exists()
                else updates.limit(0)
            )
            checks.replace_dates(updates.unionByName(unchanged), dates)
        alerts.replace_dates(
            checks.read_dates(dates).where("alert").drop("alert"), dates
        )
        if alert_count := metrics.get["failing"]:
            log.warning(
                "In batch %d, %d loads have too many broken rows", batch_id, alert_count
            )

    return start(
        load_health(raw_trips),
        warehouse,
        CHECKS_TABLE,
        process_batch,
        interval,
        output_mode="update",
    )

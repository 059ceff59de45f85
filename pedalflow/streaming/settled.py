"""Hourly ride counts that are published once, when their window is finalized.

The job tracks the watermark in its own tables because Spark's would silently drop late rows and not expose
open windows. State holds only the rides in open windows, so the work per batch does not grow with history.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.functions import clock
from pedalflow.operators.trips import TYPED_COLUMNS, cast_trips, filter_valid_trips
from pedalflow.schemas import LOAD_KEY
from pedalflow.sources.scratch import materialized
from pedalflow.sources.warehouse import Table, Warehouse
from pedalflow.streaming.arrivals import start

SETTLED_TABLE = "settled_hourly_rides"
OPEN_RIDES_TABLE = "open_hour_rides"
EXCLUDED_TABLE = "unsettled_rows"
_HOUR_KEY = ("trip_hour", "member_casual")
_MIN_HOUR_NUMBER = -(2**31)


def publish_settled_hours(
    raw_trips: DataFrame,
    warehouse: Warehouse,
    open_days: int = 45,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each hour's distinct ride count per rider type once a trip starts `open_days` days after the hour ends.

    Every valid row goes to a finalized window, an open window, or unsettled_rows with a reason: no ride ID, or a window
    finalized by an earlier batch. A trip that starts after its load time is counted but does not advance the watermark.
    """
    state = warehouse.table(OPEN_RIDES_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id, watermark_hour = _read_progress(state)
        if batch_id <= last_batch_id:
            return
        metrics = Observation()
        max_event_hour = F.max(
            F.when(F.expr("reason IS NULL AND started_at <= loaded_at"), _hour())
        ).alias("latest")
        with materialized(
            _with_exclusion_reason(batch_df, watermark_hour).observe(
                metrics, max_event_hour
            )
        ) as df:
            if metrics.get["latest"] is not None:
                watermark_hour = max(
                    watermark_hour, metrics.get["latest"] - 24 * open_days
                )
            rides = df.where("reason IS NULL").select(*_HOUR_KEY, "ride_id")
            rides = (rides.union(state.read()) if state.exists() else rides).distinct()
            warehouse.log(EXCLUDED_TABLE).put(batch_id, df.where("reason IS NOT NULL"))
            warehouse.log(SETTLED_TABLE).put(
                batch_id, _count_hourly_rides(rides.where(_hour() < watermark_hour))
            )
            state.replace(
                rides.where(_hour() >= watermark_hour), f"{batch_id}.{watermark_hour}"
            )

    return start(raw_trips, warehouse, SETTLED_TABLE, process_batch, interval)


def current_hourly_rides(warehouse: Warehouse) -> DataFrame:
    """Return hourly ride counts as of the last committed batch. Counts may still increase where `settled` is false."""
    state = warehouse.table(OPEN_RIDES_TABLE)
    published = (
        warehouse.log(SETTLED_TABLE)
        .read()
        .where(F.col("batch_id") <= _read_progress(state)[0])
        .drop("batch_id")
    )
    return published.withColumn("settled", F.lit(True)).union(
        _count_hourly_rides(state.read()).withColumn("settled", F.lit(False))
    )


def _hour() -> Column:
    return clock.epoch_hours("trip_hour")


def _read_progress(state: Table) -> tuple[int, int]:
    """Return the last committed batch ID and the watermark, which is the first open window in epoch hours."""
    last_batch_id, watermark_hour = (state.stamp or f"-1.{_MIN_HOUR_NUMBER}").split(".")
    return int(last_batch_id), int(watermark_hour)


def _with_exclusion_reason(raw_trips: DataFrame, watermark_hour: int) -> DataFrame:
    reason = F.when(F.isnull("ride_id"), "no_ride_id").when(
        _hour() < watermark_hour, "hour_settled"
    )
    trips = filter_valid_trips(cast_trips(raw_trips, *LOAD_KEY), *LOAD_KEY)
    return trips.select(*TYPED_COLUMNS, *LOAD_KEY, "trip_hour", reason.alias("reason"))


def _count_hourly_rides(rides: DataFrame) -> DataFrame:
    return rides.groupBy(*_HOUR_KEY).agg(F.count("*").alias("rides"))

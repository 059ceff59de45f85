"""Departure counts per station and hour. Each hourly window closes a fixed time after it starts.

Lateness is determined by each row's own load time. A watermark would derive it from the other rows seen so far,
making the counts depend on batch boundaries, and would drop late rows instead of retaining them.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.concurrency import run_concurrently
from pedalflow.operators.trips import (
    TYPED_COLUMNS,
    has_station,
    cast_trips,
    filter_valid_trips,
)
from pedalflow.schemas import LOAD_KEY
from pedalflow.sources.scratch import materialized
from pedalflow.sources.warehouse import Layout, Warehouse
from pedalflow.streaming.arrivals import start

COUNTS_TABLE = "station_hourly_departures"
DEPARTURES_TABLE = "counted_departures"
LATE_ROWS_TABLE = "late_departures"
_STATION_HOUR_KEY = ("start_station_id", "trip_hour")


def count_departures(
    raw_trips: DataFrame,
    warehouse: Warehouse,
    open_days: int = 45,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact distinct ride counts per station and hour, routing late rows to a separate table.

    Departures are appended to a date-partitioned table, and each batch recomputes only the dates that it affects.
    A closed date receives no more departures and is never read again. Rides are deduplicated before counting,
    so replaying a batch does not change the counts.
    """
    departures_table = warehouse.table(DEPARTURES_TABLE, Layout.DAY)
    is_on_time = F.isnull("late_row")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = Observation()
        open_dates = F.collect_set(F.when(is_on_time, F.col("trip_date"))).alias(
            "dates"
        )

        def update_counts(df: DataFrame) -> None:
            departures_table.append(df.where(is_on_time).drop("late_row"))
            dates = metrics.get["dates"]
            warehouse.table(COUNTS_TABLE, Layout.DAY).replace_dates(
                _count_distinct_rides(departures_table.read_dates(dates)), dates
            )

        def write_late_rows(df: DataFrame) -> None:
            warehouse.log(LATE_ROWS_TABLE).put(
                batch_id, df.where(~is_on_time).select("late_row.*")
            )

        with materialized(
            _departures(batch_df, open_days).observe(metrics, open_dates)
        ) as departures:
            run_concurrently(
                warehouse.spark,
                lambda step: step(departures),
                (update_counts, write_late_rows),
            )

    return start(raw_trips, warehouse, COUNTS_TABLE, process_batch, interval)


def _departures(raw_trips: DataFrame, open_days: int) -> DataFrame:
    """Return valid trips with a ride ID and start station. late_row holds the full row if its window had closed."""
    keyed_trips = raw_trips.where(
        F.isnotnull("ride_id") & has_station("start_station_id")
    )
    is_late = F.expr(f"loaded_at > trip_hour + INTERVAL '{open_days}' DAY")
    return filter_valid_trips(cast_trips(keyed_trips, *LOAD_KEY), *LOAD_KEY).select(
        "trip_date",
        *_STATION_HOUR_KEY,
        "ride_id",
        F.col("member_casual").eqNullSafe("casual").alias("casual"),
        F.when(is_late, F.struct(*TYPED_COLUMNS, *LOAD_KEY)).alias("late_row"),
    )


def _count_distinct_rides(departures: DataFrame) -> DataFrame:
    return (
        departures.groupBy(*_STATION_HOUR_KEY, "ride_id")
        .agg(F.bool_or("casual").alias("casual"))
        .groupBy(*_STATION_HOUR_KEY)
        .agg(F.count("*").alias("rides"), F.count_if("casual").alias("casual_rides"))
    )

"""Streaming jobs whose output always matches a batch rebuild over all data received so far.

Rows may arrive arbitrarily late, so no watermark could safely evict a ride's state. State is therefore kept in
warehouse Parquet tables, where it uses only disk, rather than in Spark's state store.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pedalflow.plans.incremental import merge_clean_trips, update_daily_counts
from pedalflow.sources.warehouse import Warehouse
from pedalflow.streaming.arrivals import start


def keep_clean_trips(
    raw_trips: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert trips into stg_trips. A superseding record replaces its ride, or deletes it if the record is invalid."""
    return start(
        raw_trips,
        warehouse,
        "clean_trips",
        partial(merge_clean_trips, warehouse),
        interval,
    )


def keep_daily_counts(
    raw_trips: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily_ride_counts, retracting a ride's count when a later record changes its group or deletes it."""
    return start(
        raw_trips,
        warehouse,
        "daily_counts",
        partial(update_daily_counts, warehouse),
        interval,
    )

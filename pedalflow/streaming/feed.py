"""An append-only feed of enriched trips, for consumers that cannot handle retractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.operators.conditions import enrich_trips
from pedalflow.operators.trips import (
    pack_trip,
    rejection_reason,
    cast_trips,
    unpack_trip,
    filter_valid_trips,
)
from pedalflow.plans.models import Models
from pedalflow.sources.ride_index import RideIndex
from pedalflow.sources.warehouse import Warehouse
from pedalflow.streaming.arrivals import start

FEED_TABLE = "enriched_trip_feed"


def first_valid_records(raw_trips: DataFrame) -> DataFrame:
    """Return the earliest-loaded valid record for each non-null ride ID, as a clean trip with its loaded_at."""
    sort_key = F.struct(
        rejection_reason().isNotNull(), "loaded_at", pack_trip().alias("copy")
    )
    rides = (
        cast_trips(raw_trips.where("ride_id IS NOT NULL"), "loaded_at")
        .select("ride_id", sort_key.alias("arrival"))
        .groupBy("ride_id")
        .agg(F.min("arrival").alias("arrival"))
    )
    return filter_valid_trips(
        unpack_trip(rides, "arrival.copy", "arrival.loaded_at"), "loaded_at"
    )


def publish_enriched_trips(
    raw_trips: DataFrame,
    warehouse: Warehouse,
    conditions: Models | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first valid record of each ride to the feed, ignoring later duplicates.

    Each batch is deduplicated against an index of published IDs, so only its own rides are shuffled. Weather and
    holidays come from `conditions` if given, otherwise from the warehouse tables as of each batch.
    """
    feed = warehouse.log(FEED_TABLE)
    index = RideIndex(warehouse, FEED_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        published_batch_ids = feed.batches()
        if batch_id in published_batch_ids:
            return
        rides = first_valid_records(batch_df)
        if published_batch_ids:
            index.add(
                str(published_batch_ids[-1]),
                feed.read_batch(published_batch_ids[-1]).select("ride_id"),
            )
            rides = rides.join(index.lookup(batch_df), "ride_id", "anti")
        models = conditions or Models.of(warehouse)
        feed.put(
            batch_id,
            enrich_trips(
                rides, models["stg_weather"], models["stg_holidays"], "loaded_at"
            ),
        )

    return start(raw_trips, warehouse, FEED_TABLE, process_batch, interval)

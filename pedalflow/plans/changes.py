"""Change data capture for raw trip batches: the old and new deduplicated version of every affected ride.

A late-arriving duplicate can supersede a ride's current version, moving the ride to another date or deleting it.
Each batch is therefore converted to a change set, which is persisted before any other table is modified. Tables
are then updated from the persisted changes, so a partially applied batch can be recovered by replaying it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.period import distinct_dates
from pedalflow.operators.trips import (
    may_be_duplicate,
    pack_trip,
    rejection_reason,
    cast_trips,
    unpack_trip,
    filter_valid_trips,
    with_derived_columns,
)
from pedalflow.sources.ride_index import RideIndex
from pedalflow.sources.scratch import materialize, scratch_scope
from pedalflow.sources.warehouse import Table, Warehouse

_SIDES = ("old", "new")


@dataclass
class Changes:
    """A change set from version stamp `before` (None for an initial load) to version stamp `after`.

    `rides` has ride_id, the packed trip structs `old` and `new`, old_valid and new_valid. `all_trips` returns every
    clean trip after the change, for tables that need a full refresh.
    """

    before: str | None
    after: str
    rides: DataFrame
    all_trips: Callable[[], DataFrame]

    def follow(self, table: Table) -> bool:
        """Return whether the table is at the `before` stamp, so these changes can be applied incrementally."""
        return self.before is not None and table.stamp == self.before

    @cached_property
    def gained(self) -> DataFrame:
        """The clean trips added by the batch, including new versions of updated rides."""
        return with_derived_columns(unpack_trip(self.rides.where("new_valid"), "new"))

    @cached_property
    def lost(self) -> DataFrame:
        """The clean trips removed by the batch, including old versions of updated rides."""
        return with_derived_columns(unpack_trip(self.rides.where("old_valid"), "old"))

    @cached_property
    def dates(self) -> list[date]:
        """The dates with added or removed clean trips."""
        return distinct_dates(self.gained.union(self.lost))

    def summary(self) -> DataFrame:
        """Return one row per inserted, updated or deleted clean trip, with its old and new values."""
        change_type = (
            F.when(~F.col("old_valid"), "insert")
            .when(F.col("new_valid"), "update")
            .otherwise("delete")
        )
        value_columns = (
            F.when(F.col(f"{side}_valid"), F.col(f"{side}.{column}")).alias(
                f"{side}_{column}"
            )
            for side in _SIDES
            for column in ("started_at", "ended_at", "member_casual")
        )
        effective_changes = self.rides.where("old_valid OR new_valid")
        return effective_changes.select(
            "ride_id", change_type.alias("change_type"), *value_columns
        )


class ChangeLog:
    """Persistent state for one job: its latest change set and an index of the ride versions its batches selected.

    Invalid versions are indexed too, because they can take precedence over valid duplicates that arrive later.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self._job = job
        self._latest = warehouse.table(f"{job}_changes")
        self._index = RideIndex(warehouse, job)

    @property
    def stamp(self) -> str | None:
        """The version stamp after the latest batch."""
        return self._states()[1]

    def record_batch(self, raw_trips: DataFrame, batch_id: int) -> Changes | None:
        """Record a batch by its monotonically increasing id. Return None if a later batch is already recorded."""
        if self.stamp and batch_id < int(self.stamp.rpartition(".")[2]):
            return None
        return self.record(raw_trips, f"{self._job}.{batch_id}")

    def record(self, raw_trips: DataFrame, stamp: str, afresh: bool = False) -> Changes:
        """Persist and return the changes that produce version `stamp`. Replaying the latest batch writes nothing.

        With `afresh`, state from all earlier batches is discarded.
        """
        if stamp != self.stamp:
            before = None if afresh else self.stamp
            versions = pack_trip_versions(raw_trips, was=False, stays=True)
            ride_ids = raw_trips.select("ride_id")
            with scratch_scope():
                if before:
                    self.index_latest()
                    # The existing versions are read twice, and each lookup scans both the batch and the whole index.
                    existing = materialize(self._index.lookup(raw_trips))
                    versions = versions.union(existing.selectExpr("*", "true", "true"))
                    ride_ids = ride_ids.union(existing.select("ride_id"))
                self._latest.replace(
                    compute_ride_changes(versions, ride_ids), f"{before or ''}~{stamp}"
                )
        return Changes(*self._states(), self._latest.read(), self._all_trips)

    def index_latest(self) -> None:
        """Add the latest batch to the index. If not called in advance, this happens at the start of the next batch."""
        before, after = self._states()
        self._index.add(after, self._latest_copies(), afresh=not before)

    def _latest_copies(self) -> DataFrame:
        return self._latest.read().selectExpr("ride_id", "new AS copy")

    def _states(self) -> tuple[str | None, str | None]:
        """Return the version stamps before and after the latest batch."""
        before, after = (self._latest.stamp or "~").split("~")
        return before or None, after or None

    def _all_trips(self) -> DataFrame:
        deduplicated = self._latest_copies()
        if self._states()[0]:
            deduplicated = (
                deduplicated.union(self._index.read())
                .groupBy("ride_id")
                .agg(F.min("copy").alias("copy"))
            )
        return filter_valid_trips(unpack_trip(deduplicated, "copy"))


def pack_trip_versions(raw_trips: DataFrame, was: bool, stays: bool) -> DataFrame:
    """Pack each row into a `copy` struct and flag whether it exists before (`was`) and after (`stays`) a change."""
    flags = (F.lit(was).alias("was"), F.lit(stays).alias("stays"))
    return cast_trips(raw_trips).select("ride_id", pack_trip().alias("copy"), *flags)


def compute_ride_changes(
    versions: DataFrame, ride_ids: DataFrame | None = None
) -> DataFrame:
    """Return the rides in `pack_trip_versions` output whose selected version changes, in the `Changes.rides` schema.

    Rides with a single version need no deduplication, so only `may_be_duplicate` rows are shuffled. Pass `ride_ids`,
    the ride_id of every version, to find them without casting the rows again.
    """
    maybe_duplicate = may_be_duplicate(versions if ride_ids is None else ride_ids)
    candidates = versions.selectExpr(
        "ride_id", "if(was, copy, NULL) AS old", "if(stays, copy, NULL) AS new"
    )
    deduped = (
        candidates.where(maybe_duplicate)
        .groupBy("ride_id")
        .agg(*(F.min(side).alias(side) for side in _SIDES))
    )
    return (
        candidates.where(~maybe_duplicate)
        .union(deduped)
        .where("NOT old <=> new")
        .withColumns(
            {f"{side}_valid": rejection_reason(f"{side}.").isNull() for side in _SIDES}
        )
    )

"""Atomic table replacement using alternating snapshots.

A table's folder holds up to two snapshots (editions) and an empty marker file whose name identifies the current one.
A replacement overwrites the inactive snapshot and then commits by renaming the marker. If it fails at any point,
readers see either all the old rows or all the new rows, and a query already reading the old snapshot can still finish.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from pedalflow.sources.folders import list_child_names, write_marker

_SNAPSHOT_FOLDERS = ("edition=0", "edition=1")


class Version(NamedTuple):
    """Metadata encoded in a marker's file name. `stamp` is a writer-defined id for the data, e.g. its source loads."""

    number: int
    edition: int
    partition_column: str
    stamp: str

    @property
    def marker(self) -> str:
        return "-".join(("_version", *map(str, self)))


def new_stamp() -> str:
    """Generate a unique version stamp."""
    return uuid.uuid4().hex[:12]


class TableSnapshots:
    """Manages the snapshots of the table at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> Version | None:
        """Return the latest published version, if any. On object stores, two markers may coexist during a rename."""
        markers = (
            name.split("-", 4)[1:]
            for name in list_child_names(self.spark, self.path, "_version-*")
        )
        return max(
            (
                Version(int(number), int(edition), *rest)
                for number, edition, *rest in markers
            ),
            default=None,
        )

    def folder(self, edition: int) -> str:
        return f"{self.path}/{_SNAPSHOT_FOLDERS[edition % len(_SNAPSHOT_FOLDERS)]}"

    def next_edition(self) -> int:
        """Return the edition number of the next snapshot, whose folder is safe to overwrite."""
        if current := self.current():
            return current.edition + 1
        if set(list_child_names(self.spark, self.path)) - set(_SNAPSHOT_FOLDERS):
            raise ValueError(
                f"{self.path} holds files that are not a warehouse table; choose another folder."
            )
        return 0

    def publish(self, edition: int, partition_column: str, stamp: str) -> Version:
        """Commit a fully written snapshot, making it visible to readers."""
        previous = self.current()
        new_version = Version(
            previous.number + 1 if previous else 1, edition, partition_column, stamp
        )
        write_marker(
            self.spark,
            f"{self.path}/{new_version.marker}",
            previous and f"{self.path}/{previous.marker}",
        )
        return new_version

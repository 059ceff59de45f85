"""A persistent index of rides from earlier batches, bucketed so that lookups do not shuffle the indexed rows."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.sources.folders import qualify_path
from pedalflow.sources.tables import small_table
from pedalflow.sources.warehouse import Warehouse

ROWS_PER_BUCKET = 5_000_000
_KEY = "ride_hash"


class _Segment(NamedTuple):
    slot: int
    buckets: int
    rows: int


class RideIndex:
    """An index of rows by ride_id, stored in Parquet segments that are bucketed by the id's hash.

    Each new batch is compacted with the segments that are at most twice its size. This keeps the segment count low,
    and a large segment is rewritten only once newer data reaches half its size. A batch is written to an unused slot
    and then committed by replacing a small manifest of active segments, so `add` is safe to interrupt and retry.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self.spark = warehouse.spark
        self.path = f"{qualify_path(self.spark, warehouse.root)}/ride_indexes/{job}"
        self._listing = warehouse.table(f"{job}_segments")

    def add(self, batch_id: str, df: DataFrame, afresh: bool = False) -> None:
        """Add a batch to the index, unless it was the last one committed. `afresh` discards all earlier batches."""
        if batch_id == self._listing.stamp:
            return
        segments = self._segments()
        free_slot = min(
            set(range(len(segments) + 1)) - {segment.slot for segment in segments}
        )
        segments, row_count = [] if afresh else segments, df.count()
        while segments and segments[-1].rows <= 2 * row_count:
            segment_to_merge = segments.pop()
            df = df.unionByName(self._read(segment_to_merge))
            row_count = row_count + segment_to_merge.rows
        num_buckets = max(
            row_count // ROWS_PER_BUCKET,
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        segments.append(_Segment(free_slot, num_buckets, row_count))
        self._write(segments[-1], df.withColumn(_KEY, _ride_hash()))
        manifest = small_table(
            self.spark, segments, "slot int, buckets int, rows bigint"
        )
        self._listing.replace(manifest.coalesce(1), batch_id)

    def read(self) -> DataFrame:
        """Return all rows in the index."""
        return reduce(DataFrame.union, map(self._read, self._segments()))

    def lookup(self, rides: DataFrame) -> DataFrame:
        """Return the indexed rows for the given ride ids, including null. Rare hash collisions may add other rides.

        The lookup keys are repartitioned to match the buckets, so the indexed rows are neither shuffled nor sorted.
        """
        lookup_keys = rides.select(_ride_hash().alias(_KEY)).distinct()

        def lookup_segment(segment: _Segment) -> DataFrame:
            if not segment.rows:
                return self._read(segment)
            partitioned_keys = lookup_keys.repartition(segment.buckets, _KEY).hint(
                "shuffle_hash"
            )
            return (
                self._bucketed(segment).join(partitioned_keys, _KEY, "semi").drop(_KEY)
            )

        return reduce(DataFrame.union, map(lookup_segment, self._segments()))

    def _segments(self) -> list[_Segment]:
        """Return the active segments, oldest and largest first."""
        manifest_rows = self._listing.read().collect() if self._listing.exists() else []
        return sorted(
            (_Segment(*row) for row in manifest_rows), key=lambda segment: -segment.rows
        )

    def _folder(self, slot: int) -> str:
        return f"{self.path}/slot={slot}"

    def _write(self, segment: _Segment, df: DataFrame) -> None:
        """Write a segment. Empty segments are not bucketed, as that would leave no file to infer the schema from."""
        if not segment.rows:
            df.write.parquet(self._folder(segment.slot), "overwrite")
            return
        with self._table_name() as name:
            writer = df.repartition(segment.buckets, _KEY).write.bucketBy(
                segment.buckets, _KEY
            )
            writer.saveAsTable(
                name, "parquet", "overwrite", path=self._folder(segment.slot)
            )

    def _read(self, segment: _Segment) -> DataFrame:
        return self.spark.read.parquet(self._folder(segment.slot)).drop(_KEY)

    def _bucketed(self, segment: _Segment) -> DataFrame:
        folder = self._folder(segment.slot)
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.spark.read.parquet(folder).schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({_KEY}) INTO {segment.buckets} BUCKETS LOCATION {{folder}}",
                folder=folder,
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from a catalog. The table is external, so dropping it keeps the files.
        """
        name = f"ride_index_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _ride_hash() -> Column:
    return F.xxhash64("ride_id")

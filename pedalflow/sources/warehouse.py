"""Parquet-backed warehouse tables. Each table supports only one writer at a time."""

from collections.abc import Collection, Mapping
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalflow.functions.clock import date_of, is_on_dates
from pedalflow.operators.membership import bloom_might_contain
from pedalflow.sources.editions import TableSnapshots, Version, new_stamp
from pedalflow.sources.folders import list_child_names
from pedalflow.sources.scratch import scratch_folder
from pedalflow.sources.tables import small_table, table_path
from pedalflow.sources.trip_loads import TripLoads

# The date column of each table that does not use the default, trip_date.
DATE_COLUMNS = {
    "stg_weather": "weather_hour",
    "station_hourly_departures": "trip_hour",
    "load_checks": "loaded_at",
    "load_alerts": "loaded_at",
}
# Tables with only a few rows per date.
SMALL_DATED_TABLES = ("fct_daily_demand", "fct_daypart_demand")
# The version stamp of a table while an in-place write is in progress.
UNFINISHED = "unfinished"


class Layout(Enum):
    """Partition granularity, which determines how much an update rewrites. Values name the partition column."""

    WHOLE = "none"
    MONTH = "month"
    DAY = "day"

    def partition_of(self, day: date) -> str:
        return day.isoformat()[:7] if self is Layout.MONTH else day.isoformat()

    def label(self, df: DataFrame, date_column: str) -> DataFrame:
        """Add the month or day partition column."""
        day = date_of(date_column).cast("string")
        return df.withColumn(
            self.value, day.substr(1, 7) if self is Layout.MONTH else day
        )


def _write_empty_partition(spark: SparkSession, schema: StructType, path: str) -> None:
    """Overwrite a partition with zero rows, preserving the schema so that an empty table stays readable."""
    small_table(spark, [], schema.toDDL()).write.parquet(path, "overwrite")


class Table:
    """A table that supports full overwrite, overwrite by date and merge by key.

    Full overwrites are atomic, as are updates to unpartitioned tables. Other updates replace partitions
    one at a time, and the version stamp is `UNFINISHED` until all are written.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.editions = TableSnapshots(spark, table_path(root, name))
        self.date_column = DATE_COLUMNS.get(name, "trip_date")
        self.wanted_layout: Layout | None = None
        self._schemas: dict[Version, StructType] = {}
        self._reads: dict[Version, DataFrame] = {}

    def exists(self) -> bool:
        return self.editions.current() is not None

    @property
    def stamp(self) -> str | None:
        """The version stamp set by the last writer, or None if the table does not exist."""
        version = self.editions.current()
        return version and version.stamp

    @property
    def location(self) -> str:
        """The plain Parquet directory of the current snapshot."""
        return self.editions.folder(self._version().edition)

    def read(self) -> DataFrame:
        version = self._version()
        df = self._reads.get(version)
        if df is None:
            df = self._read([self.editions.folder(version.edition)])
            self._reads = {version: df}
        return df

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for `dates` without listing the files of other partitions."""
        return self._read_around(dates).where(is_on_dates(self.date_column, dates))

    def replace(self, df: DataFrame, stamp: str | None = None) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        snapshot_id = self.editions.next_edition()
        layout = self.wanted_layout or self._layout()
        metrics = Observation()
        path = self.editions.folder(snapshot_id)
        row_count = F.count("*").alias("rows")
        if layout is Layout.WHOLE:
            df.observe(metrics, row_count).write.parquet(path, "overwrite")
        else:
            writer = self._arranged(df, layout).observe(metrics, row_count).write
            writer.option("partitionOverwriteMode", "static").parquet(
                path, "overwrite", layout.value
            )
            if not metrics.get["rows"]:
                _write_empty_partition(
                    self.spark,
                    df.schema,
                    f"{path}/{layout.value}={layout.partition_of(date.max)}",
                )
        self._schemas = {
            self.editions.publish(
                snapshot_id, layout.value, stamp or new_stamp()
            ): df.schema
        }
        return metrics.get["rows"]

    def append(self, df: DataFrame, stamp: str | None = None) -> None:
        """Append rows without rewriting existing data. Unlike the other writes, this is not idempotent."""
        if not self.exists():
            self.replace(df, stamp)
            return
        version, layout = self._version(), self._layout()
        self.editions.publish(version.edition, layout.value, UNFINISHED)
        if layout is Layout.WHOLE:
            df.write.parquet(self.location, "append")
        else:
            self._arranged(df, layout).write.parquet(
                self.location, "append", layout.value
            )
        self._schemas = {
            self.editions.publish(
                version.edition, layout.value, stamp or new_stamp()
            ): df.schema
        }

    def replace_dates(
        self, df: DataFrame, dates: Collection[date], stamp: str | None = None
    ) -> None:
        """Overwrite the rows for `dates` with `df`, which must contain only rows on those dates.

        If `stamp` is omitted, the table keeps its current version stamp.
        """
        if not self.exists():
            self.replace(df, stamp)
        elif self._layout() is Layout.DAY:
            self._update(df, None, dates, stamp)
        else:
            self._update(
                df,
                self._read_around(dates).where(~is_on_dates(self.date_column, dates)),
                dates,
                stamp,
            )

    def merge(
        self,
        df: DataFrame,
        keys: DataFrame,
        dates: Collection[date],
        stamp: str | None = None,
    ) -> None:
        """Delete rows whose key is in the single-column DataFrame `keys` (null-safe match), then insert `df`.

        `dates` must cover every deleted or inserted row. A Bloom filter keeps most retained rows out of the shuffle.
        """
        (key,), target_df = keys.columns, self._read_around(dates)
        might_match = bloom_might_contain(
            F.col(key), keys.select(F.col(key).cast(target_df.schema[key].dataType))
        )
        unmatched_df = target_df.where(might_match).join(
            keys.toDF("merged_key"), F.col(key).eqNullSafe(F.col("merged_key")), "anti"
        )
        self._update(
            df.unionByName(unmatched_df), target_df.where(~might_match), dates, stamp
        )

    def _version(self) -> Version:
        if version := self.editions.current():
            return version
        raise FileNotFoundError(f"There is no table at {self.editions.path}.")

    def _layout(self) -> Layout:
        version = self.editions.current()
        return Layout(version.partition_column) if version else Layout.WHOLE

    def _read(self, paths: Collection[str]) -> DataFrame:
        version = self._version()
        reader = self.spark.read.option(
            "basePath", self.editions.folder(version.edition)
        )
        if schema := self._schemas.get(version):
            reader = reader.schema(schema)
        return reader.parquet(*paths).drop(version.partition_column)

    def _partition_folders(self, dates: Collection[date]) -> dict[str, str]:
        """Return the paths of the existing partitions that cover `dates`, keyed by partition value."""
        layout, location = self._layout(), self.location
        paths = {
            name.partition("=")[2]: f"{location}/{name}"
            for name in list_child_names(self.spark, location)
        }
        return {
            value: paths[value]
            for value in sorted(paths.keys() & map(layout.partition_of, dates))
        }

    def _read_around(self, dates: Collection[date]) -> DataFrame:
        if self._layout() is Layout.WHOLE:
            return self.read()
        paths = self._partition_folders(dates)
        return self._read(paths.values()) if paths else self.read().limit(0)

    def _arranged(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add the partition column and distribute rows by it to limit the number of files per partition."""
        output_df = layout.label(df, self.date_column)
        if self.name in SMALL_DATED_TABLES:
            # Opening a file costs more than writing a day's rows, so spread the days across all cores.
            return output_df.repartition(
                self.spark.sparkContext.defaultParallelism, layout.value
            )
        # Unlike repartition, rebalance splits a skewed day or month across multiple tasks.
        return output_df.hint("rebalance", layout.value)

    def _update(
        self,
        df: DataFrame,
        retained_df: DataFrame | None,
        dates: Collection[date],
        stamp: str | None,
    ) -> None:
        """Overwrite the partitions covering `dates` with `df` and `retained_df`. Retained rows need no shuffle."""
        version, layout = self._version(), self._layout()
        if layout is Layout.WHOLE:
            self.replace(df.unionByName(retained_df), stamp or version.stamp)
            return
        partition_paths = self._partition_folders(dates)
        output_df = self._arranged(df, layout)
        metrics = Observation()
        if retained_df is not None:
            output_df = output_df.unionByName(
                layout.label(retained_df, self.date_column)
            )
        writer = output_df.observe(
            metrics, F.collect_set(layout.value).alias("filled")
        ).write
        self.editions.publish(version.edition, layout.value, UNFINISHED)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.location, "overwrite", layout.value
        )
        for empty_partition in partition_paths.keys() - metrics.get["filled"]:
            _write_empty_partition(
                self.spark, df.schema, partition_paths[empty_partition]
            )
        self._schemas = {
            self.editions.publish(
                version.edition, layout.value, stamp or version.stamp
            ): df.schema
        }


class BatchLog:
    """A table partitioned by batch ID. Batches appear atomically, and writing the same ID again overwrites it."""

    def __init__(self, spark: SparkSession, path: str, batch_column: str):
        self.spark = spark
        self.path = path
        self.column = batch_column
        self._schema = None

    def batches(self) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in list_child_names(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read all batches, with the batch ID as the last column."""
        return self._read(self.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without the batch ID column."""
        return self._read(f"{self.path}/{self.column}={batch_id}")

    def put(self, batch_id: int, df: DataFrame) -> int:
        """Write one batch and return its row count."""
        metrics = Observation()
        # Add the partition column last so that Spark recognizes it as a constant and skips sorting by it.
        writer = (
            df.observe(metrics, F.count("*").alias("rows"))
            .withColumn(self.column, F.lit(batch_id))
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", self.column
        )
        if not metrics.get["rows"]:
            _write_empty_partition(
                self.spark, df.schema, f"{self.path}/{self.column}={batch_id}"
            )
        self._schema = df.schema
        return metrics.get["rows"]

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(path)


class Warehouse:
    """A directory of named tables. `root` defaults to a scratch directory that is deleted when the application exits.

    `layouts` overrides the partitioning that jobs request, starting with each table's next full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        layouts: Mapping[str, Layout] | None = None,
    ):
        self.spark = spark
        self.root = root or scratch_folder(spark)
        self.trip_loads = TripLoads(spark, table_path(self.root, "raw_trips"))
        self._layouts = layouts or {}
        self._tables: dict[str, Table] = {}
        self._logs: dict[str, BatchLog] = {}

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return the named table. Its next full overwrite uses `layout` if given, otherwise its current layout."""
        table = self._tables.setdefault(name, Table(self.spark, self.root, name))
        table.wanted_layout = self._layouts.get(name) or layout or table.wanted_layout
        return table

    def log(self, name: str, batch_column: str = "batch_id") -> BatchLog:
        """Return the named batch log, which stores its batch IDs in `batch_column`."""
        return self._logs.setdefault(
            name, BatchLog(self.spark, table_path(self.root, name), batch_column)
        )

    def holds(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Overwrite the named table and read it back."""
        table = self.table(name, layout)
        table.replace(df)
        return table.read()

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, under the warehouse root so that it stays with its tables."""
        return f"{self.root}/checkpoints/{name}"

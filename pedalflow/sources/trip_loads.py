"""Raw trip storage, partitioned by load ID, with each load's rejected lines and file manifest."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.parsing import parse_time
from pedalflow.schemas import INPUT_SCHEMAS
from pedalflow.sources.editions import TableSnapshots, new_stamp
from pedalflow.sources.folders import make_folder

LOAD_COLUMN = "load_id"
_LINE_SCHEMA = f"{INPUT_SCHEMAS['raw_trips']}, line_text string, reason string"
_FILE_SCHEMA = "source_file string, start_date date, end_date date"


class Load(NamedTuple):
    """One load: `lines` holds raw trips, rejected where `reason` is set, and `files` lists their source_file values."""

    lines: DataFrame
    files: DataFrame

    @classmethod
    def of(cls, raw_trips: DataFrame) -> "Load":
        """Create a load from a table of raw trips."""
        return cls(raw_trips, raw_trips.select("source_file").distinct())


class TripLoads:
    """The raw_trips table of a warehouse.

    Its version stamp ends with the number of committed loads, and only those are read. A load's rows, rejects and
    manifest therefore become visible atomically, and the next load overwrites any output of an interrupted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.editions = TableSnapshots(spark, path)

    def count(self) -> int:
        """Return the number of committed loads. Load IDs start at 1."""
        version = self.editions.current()
        return int(version.stamp.partition(".")[2]) if version else 0

    def stamp_after(self, load_id: int) -> str | None:
        """Return the table's version stamp as of `load_id`, or None before the first load."""
        return (
            f"{self.editions.current().stamp.partition('.')[0]}.{load_id}"
            if load_id
            else None
        )

    def load_behind(self, stamp: str | None) -> int:
        """Return the load ID for a `stamp_after` stamp, or 0 if it is from another table or predates a replacement."""
        suffix = (stamp or "").partition(".")[2]
        return (
            int(suffix)
            if suffix.isdecimal() and stamp == self.stamp_after(int(suffix))
            else 0
        )

    def lines(self, load_ids: range | None = None) -> DataFrame:
        """Read the accepted and rejected lines of the given loads (all by default), including load_id."""
        return self._read("", _LINE_SCHEMA, load_ids)

    def read(self, load_ids: range | None = None) -> DataFrame:
        """Read the accepted raw trips of the given loads (all by default), including load_id."""
        return self.lines(load_ids).where("reason IS NULL").drop("line_text", "reason")

    def rejects(self) -> DataFrame:
        """Read the malformed lines rejected during loading."""
        return (
            self.lines()
            .where("reason IS NOT NULL")
            .select("source_file", "line_text", "reason", LOAD_COLUMN)
        )

    def files(self) -> DataFrame:
        """Read the manifest: every loaded file with its load_id and that load's min and max trip start dates."""
        return self._read("/_files", _FILE_SCHEMA, None)

    def append(self, load: Load) -> None:
        """Write and commit a new load."""
        if (version := self.editions.current()) is None:
            self.replace([load])
            return
        load_id = self.count() + 1
        self._write(version.edition, load_id, load)
        self.editions.publish(version.edition, LOAD_COLUMN, self.stamp_after(load_id))

    def replace(self, loads: Iterable[Load]) -> None:
        """Overwrite the table with one or more loads. Readers see the previous snapshot until all are written."""
        snapshot_id = self.editions.next_edition()
        load_id = 0
        for load_id, load in enumerate(loads, start=1):
            self._write(snapshot_id, load_id, load)
        self.editions.publish(snapshot_id, LOAD_COLUMN, f"{new_stamp()}.{load_id}")

    def _read(self, subdir: str, schema: str, load_ids: range | None) -> DataFrame:
        base_path = self.editions.folder(self.editions.current().edition) + subdir
        paths = (
            f"{base_path}/{LOAD_COLUMN}={i}"
            for i in (range(1, self.count() + 1) if load_ids is None else load_ids)
        )
        return (
            self.spark.read.schema(f"{schema}, {LOAD_COLUMN} int")
            .option("basePath", base_path)
            .parquet(*paths)
        )

    def _write(self, snapshot_id: int, load_id: int, load: Load) -> None:
        base_path = self.editions.folder(snapshot_id)
        metrics = Observation()
        lines = (
            load.lines.withColumn("day", parse_time("started_at").cast("date"))
            .observe(
                metrics,
                F.min("day").alias("start_date"),
                F.max("day").alias("end_date"),
            )
            .drop("day")
        )
        if load_id == 1:
            # Overwriting the whole snapshot directory also deletes stale files from its previous use.
            writer = lines.withColumn(LOAD_COLUMN, F.lit(load_id)).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(base_path, "overwrite", LOAD_COLUMN)
            make_folder(self.spark, f"{base_path}/{LOAD_COLUMN}={load_id}")
        else:
            lines.write.parquet(f"{base_path}/{LOAD_COLUMN}={load_id}", "overwrite")
        date_bounds = {
            name: F.lit(day and day.isoformat()).cast("date")
            for name, day in metrics.get.items()
        }
        manifest = load.files.select("source_file").withColumns(date_bounds)
        manifest.write.parquet(
            f"{base_path}/_files/{LOAD_COLUMN}={load_id}", "overwrite"
        )

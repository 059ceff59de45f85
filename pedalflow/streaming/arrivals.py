"""File stream sources and the shared helper for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from pedalflow.functions.clock import utc_to_local_time
from pedalflow.schemas import INPUT_SCHEMAS, TRIP_FIELDS
from pedalflow.sources import csv_files
from pedalflow.sources.csv_files import CsvFolder
from pedalflow.sources.editions import TableSnapshots
from pedalflow.sources.folders import File, make_folder
from pedalflow.sources.tables import small_table
from pedalflow.sources.warehouse import BatchLog, Warehouse


def _file_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest it has seen. Raise the limit to include them.
    return spark.readStream.options(maxFileAge="100000d", recursiveFileLookup=True)


def trip_file_stream(
    path: str, staging_log: BatchLog, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw trips from the well-formed lines of the CSV files under `path`, oldest file first.

    Files that Spark treats as hidden are ingested through `staging_log`, a batch log owned by the job. Hidden files
    that arrive while the job is running are not picked up until the next `relay_hidden_files` call.
    """
    spark = staging_log.spark
    source = CsvFolder(spark, path, TRIP_FIELDS)
    reader = _file_stream_reader(spark)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    relay_hidden_files(path, staging_log)
    visible = source.data_lines(
        reader.text(csv_files.escape_glob(source.path), lineSep="\n")
    )
    hidden = (
        _file_stream_reader(spark)
        .schema(csv_files.LINE_SCHEMA)
        .parquet(staging_log.path)
        .where("line_text != ''")
    )
    trips = csv_files.accepted(
        csv_files.parse_lines(visible.union(hidden), TRIP_FIELDS)
    )
    return trips.withColumn("loaded_at", utc_to_local_time(F.col("landed_at"))).drop(
        "landed_at"
    )


def relay_hidden_files(path: str, staging_log: BatchLog) -> None:
    """Append the lines of hidden files under `path` to `staging_log`, skipping files that are already staged."""
    source = CsvFolder(staging_log.spark, path, TRIP_FIELDS)
    batch_ids = staging_log.batches()
    make_folder(staging_log.spark, staging_log.path)
    files = list(filter(csv_files.is_hidden, source.files()))
    if files and batch_ids:
        files_df = small_table(
            staging_log.spark, files, "source_file string, modified_ms bigint"
        )
        files = [
            File(*row)
            for row in files_df.join(
                staging_log.read(), "source_file", "anti"
            ).collect()
        ]
    if files:
        staging_log.put(len(batch_ids), source.hidden_lines(files))


def raw_trip_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw trips from a Parquet directory.

    Each batch reads all available files, so loads that arrive atomically and in order are never split across batches.
    """
    if TableSnapshots(spark, path).current():
        raise ValueError(
            f"{path} is a warehouse table, which also holds files that are not current."
        )
    return _file_stream_reader(spark).schema(INPUT_SCHEMAS["raw_trips"]).parquet(path)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or processes the available data and stops if it is None.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID. `process_batch` must
    therefore be idempotent, which gives the job exactly-once semantics.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )

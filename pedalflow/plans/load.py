"""Ingest CSV folders into the raw tables. Malformed lines are rejected and counted; values remain strings."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pedalflow.concurrency import run_concurrently
from pedalflow.functions.clock import current_local_time
from pedalflow.schemas import HOLIDAY_FIELDS, TRIP_FIELDS, WEATHER_FIELDS
from pedalflow.sources import csv_files
from pedalflow.sources.csv_files import CsvFolder
from pedalflow.sources.folders import File
from pedalflow.sources.tables import read_input, small_table
from pedalflow.sources.trip_loads import Load
from pedalflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FIELDS = {"trips": TRIP_FIELDS, "weather": WEATHER_FIELDS, "holidays": HOLIDAY_FIELDS}
FILES_PER_LOAD = 10_000


class CsvFolders(NamedTuple):
    trips: str
    weather: str
    holidays: str


class Loaded(NamedTuple):
    """Load metrics: files read, rows loaded and lines rejected."""

    files: int = 0
    rows: int = 0
    rejected: int = 0


class _LoadCounter:
    """Collects file and line counts as the data is written."""

    def __init__(self, kind: str):
        self._kind = kind
        self._parts: list[tuple[int, Observation]] = []

    def lines(self, source: CsvFolder, files: list[File]) -> DataFrame:
        self._parts.append((len(files), obs := Observation()))
        return source.read(files).observe(
            obs, F.count("*").alias("lines"), F.count("reason").alias("rejected")
        )

    def total(self) -> Loaded:
        lines, rejected = (
            sum(obs.get[name] for _, obs in self._parts)
            for name in ("lines", "rejected")
        )
        metrics = Loaded(
            sum(file_count for file_count, _ in self._parts), lines - rejected, rejected
        )
        log.info(
            "Loaded %s: %d files, %d rows, %d lines rejected", self._kind, *metrics
        )
        return metrics


def load_new_trips(
    warehouse: Warehouse, folder: str, files_per_load: int = FILES_PER_LOAD
) -> Loaded:
    """Append new files to raw_trips. Files are listed recursively and identified by their path relative to `folder`.

    Files are committed in numbered loads, so an interruption loses at most one load's work and no file is loaded twice.
    """
    loads = warehouse.trip_loads
    source = CsvFolder(warehouse.spark, folder, TRIP_FIELDS)
    counter = _LoadCounter("trips")
    if loads.count():
        batches = _batch_files(
            _filter_new_files(source.files(), loads.files()), files_per_load
        )
    else:
        batches = _ensure_one_batch(_batch_files(source.files(), files_per_load))
    for files in batches:
        loads.append(_build_trip_load(counter, source, files))
    return counter.total()


def reload_trips(
    warehouse: Warehouse, folder: str, files_per_load: int = FILES_PER_LOAD
) -> Loaded:
    """Overwrite raw_trips from the whole folder. Readers see the previous data until the reload succeeds."""
    source = CsvFolder(warehouse.spark, folder, TRIP_FIELDS)
    counter = _LoadCounter("trips")
    batches = _ensure_one_batch(_batch_files(source.files(), files_per_load))
    warehouse.trip_loads.replace(
        _build_trip_load(counter, source, files) for files in batches
    )
    return counter.total()


def _batch_files(files: Iterable[File], batch_size: int) -> Iterator[list[File]]:
    remaining = iter(files)
    return iter(lambda: list(islice(remaining, batch_size)), [])


def _ensure_one_batch(batches: Iterator[list[File]]) -> Iterator[list[File]]:
    """Return at least one batch, possibly empty, so that a load without files still creates the table."""
    return chain([next(batches, [])], batches)


def _filter_new_files(files: Iterable[File], manifest: DataFrame) -> Iterator[File]:
    """Yield the files missing from the manifest, checking in batches to avoid holding the full listing in memory."""
    for batch in _batch_files(files, FILES_PER_LOAD):
        listing = small_table(
            manifest.sparkSession, batch, "source_file string, modified_ms bigint"
        )
        yield from sorted(
            File(*row)
            for row in listing.join(manifest, "source_file", "anti").collect()
        )


def _build_trip_load(
    counter: _LoadCounter, source: CsvFolder, files: list[File]
) -> Load:
    fields = (f"if(reason IS NULL, {field}, NULL) AS {field}" for field in TRIP_FIELDS)
    lines = counter.lines(source, files).withColumn("loaded_at", current_local_time())
    return Load(
        lines.selectExpr(
            *fields,
            "source_file",
            "loaded_at",
            "nvl2(reason, line_text, NULL) AS line_text",
            "reason",
        ),
        small_table(
            source.spark, [(file.name,) for file in files], "source_file string"
        ).coalesce(1),
    )


def loaded_file_counts(warehouse: Warehouse) -> DataFrame:
    """Return the load_id and loaded, rejected and distinct ride counts per trip file, including empty files."""
    lines_by_file = warehouse.trip_loads.lines().groupBy("source_file", "load_id")
    measures = {
        "rows_loaded": F.count_if(F.isnull("reason")),
        "rows_rejected": F.count("reason"),
        "distinct_rides": F.count_distinct("ride_id"),
    }
    counts = lines_by_file.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    files = warehouse.trip_loads.files().select("source_file", "load_id")
    return files.join(counts, files.columns, "left").fillna(0, list(measures))


def _reload(
    warehouse: Warehouse, kind: str, folder: str, *extra_columns: str
) -> Loaded:
    source = CsvFolder(warehouse.spark, folder, FIELDS[kind])
    counter = _LoadCounter(kind)
    valid_rows = csv_files.accepted(counter.lines(source, list(source.files())))
    warehouse.table(f"raw_{kind}").replace(
        valid_rows.selectExpr(*FIELDS[kind], *extra_columns)
    )
    return counter.total()


def reload_weather(warehouse: Warehouse, folder: str) -> Loaded:
    """Overwrite raw_weather from the folder. Rows include their file's timestamp so staging prefers the latest file."""
    return _reload(warehouse, "weather", folder, "landed_at AS _ingested_at")


def reload_holidays(warehouse: Warehouse, folder: str) -> Loaded:
    """Overwrite raw_holidays from the folder."""
    return _reload(warehouse, "holidays", folder)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return table_name and row_count for each table."""
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def raw_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row counts of the raw trips, weather and holidays tables."""
    return row_counts(
        {
            kind: read_input(warehouse.spark, warehouse.root, f"raw_{kind}")
            for kind in FIELDS
        }
    )


def reload_raw(warehouse: Warehouse, folders: CsvFolders) -> DataFrame:
    """Overwrite all three raw tables and return an audit of files read, rows stored and lines rejected."""
    loaders = {
        "trips": reload_trips,
        "weather": reload_weather,
        "holidays": reload_holidays,
    }
    results = run_concurrently(
        warehouse.spark,
        lambda kind: loaders[kind](warehouse, getattr(folders, kind)),
        loaders,
    )
    stored_counts = dict(raw_row_counts(warehouse).collect())
    audit = []
    for kind, metrics in zip(loaders, results, strict=True):
        if stored_counts[kind] != metrics.rows:
            raise RuntimeError(
                f"raw_{kind} holds {stored_counts[kind]} rows after a reload of {metrics.rows}."
            )
        audit.append((kind, metrics.files, stored_counts[kind], metrics.rejected))
    schema = "table_name string, files bigint, row_count bigint, rows_rejected bigint"
    return small_table(warehouse.spark, audit, schema)


def quarantine_rejects(warehouse: Warehouse, folders: CsvFolders) -> DataFrame:
    """Write rejected lines to the quarantine table and return them with the reject count for each file."""
    spark = warehouse.spark
    rejects = (
        csv_files.rejected(CsvFolder(spark, folder, FIELDS[kind]).read()).selectExpr(
            f"'{kind}' AS folder", "source_file AS file_name", "line_text", "reason"
        )
        for kind, folder in folders._asdict().items()
    )
    quarantined = warehouse.publish("quarantine", reduce(DataFrame.union, rejects))
    reject_counts = quarantined.groupBy("folder", "file_name").agg(
        F.count("*").alias("file_rejects")
    )
    return quarantined.join(reject_counts, ["folder", "file_name"]).select(
        "folder", "file_name", "line_text", "file_rejects", "reason"
    )

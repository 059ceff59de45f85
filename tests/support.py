"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pedalflow.queries.sql import load_statement
from pedalflow.schemas import INPUT_SCHEMAS, TRIP_FIELDS
from pedalflow.sources.editions import TableSnapshots
from pedalflow.sources.warehouse import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(
    ride_id: str | None,
    started_at="2022-01-05 08:00:00",
    ended_at="2022-01-05 08:20:00",
    **other,
) -> dict:
    """Build a raw trip row with valid defaults and optional field overrides."""
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": started_at,
        "ended_at": ended_at,
        "start_station_name": "North Gate",
        "start_station_id": "s1",
        "end_station_name": "South Gate",
        "end_station_id": "s2",
        "start_lat": "41.88",
        "start_lng": "-87.63",
        "end_lat": "41.87",
        "end_lng": "-87.62",
        "member_casual": "member",
        "source_file": "trips.csv",
        "loaded_at": datetime(2022, 2, 2),
        **other,
    }


def make_trip_on(ride_id: str | None, day: str, hour: int = 8, **other) -> dict:
    """Build a valid 20-minute trip starting at the given day and hour."""
    return trip(ride_id, f"{day} {hour:02}:00:00", f"{day} {hour:02}:20:00", **other)


def make_weather_row(
    weather_time: str | None, temp="10", precip="0", ingested_at=datetime(2022, 2, 1)
) -> dict:
    """Build a raw weather row."""
    return {
        "weather_time": weather_time,
        "temperature_2m": temp,
        "precipitation": precip,
        "wind_speed_10m": "12",
        "apparent_temperature": temp,
        "_ingested_at": ingested_at,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    fields = (field.split() for field in schema.split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields),
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(rows, INPUT_SCHEMAS[table_name]), INPUT_SCHEMAS[table_name]
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def format_csv_line(row: Mapping, fields: Sequence[str] = TRIP_FIELDS) -> str:
    def format_field(value: str | None) -> str:
        needs_quotes = value is not None and (
            value == "" or "," in value or '"' in value
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    return ",".join(format_field(row[field]) for field in fields)


def write_csv(
    path: Path, rows: Iterable[Mapping | str], fields: Sequence[str] = TRIP_FIELDS
) -> None:
    """Write a CSV file with a header. Rows passed as strings are written verbatim."""
    lines = [
        ",".join(fields),
        *(
            row if isinstance(row, str) else format_csv_line(row, fields)
            for row in rows
        ),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", "utf-8")


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_glob = f"{path}/*/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob, hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(sql).to_arrow_table()


def query_expected_rows(folder: str, name: str) -> pa.Table:
    """Run the named reference SQL statement against the tables in the folder."""
    return run_sql(folder, load_statement(name))


def list_data_files(table: Table) -> dict[str, set[str]]:
    """Return Parquet file names by partition. The names change whenever a partition is rewritten."""
    return {
        partition.name: {file.name for file in partition.glob("*.parquet")}
        for partition in Path(table.location).glob("*=*")
    }


def interrupt_after_each_storage_call(
    monkeypatch: pytest.MonkeyPatch, job: Callable[[], object]
) -> Iterator[None]:
    """Rerun the job until it completes, interrupting the nth run after its nth storage call and then yielding."""
    storage_methods = (
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "saveAsTable"),
        (TableSnapshots, "publish"),
    )

    def inject_interrupt(method: Callable, countdown: Iterator[int]) -> Callable:
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            if next(countdown) <= 0:
                raise InterruptedError
            return result

        return wrapper

    for allowed_calls in count():
        with monkeypatch.context() as patch, suppress(InterruptedError):
            remaining_calls = count(allowed_calls, -1)
            for target_class, name in storage_methods:
                patch.setattr(
                    target_class,
                    name,
                    inject_interrupt(getattr(target_class, name), remaining_calls),
                )
            job()
            return
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set `spark.sql.*` options, unsetting them on exit."""
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(f"spark.sql.{name}")


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, queries: Mapping[str, Callable]
) -> Iterator[dict]:
    """Submit queries for the module's selected tests and yield futures keyed by their `(name, tables)` parameters.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    spark = request.getfixturevalue("spark")
    pool = ThreadPoolExecutor(6)

    def run_query(name: str, folder: str) -> pa.Table:
        return queries[name](spark, folder).toArrow()

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_cases = [
        test.callspec.params
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    try:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file on disk for a local session."""
    sizes = {}
    for folder in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(folder).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Measure a job's shuffle bytes with auto-broadcast disabled, polling because Spark may delete files mid-job."""
    sizes_before, observed_sizes = get_shuffle_file_sizes(spark), {}
    with settings(spark, {"autoBroadcastJoinThreshold": "-1"}), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.1).not_done:
            observed_sizes |= get_shuffle_file_sizes(spark)
        future.result()
    return sum(
        size
        for path, size in (observed_sizes | get_shuffle_file_sizes(spark)).items()
        if path not in sizes_before
    )


def get_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls last."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    table = table.select(list(columns)) if columns else table
    # Sort by floating-point columns last so that rounding differences do not reorder the rows.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns {actual_columns}, expected {expected_columns}"
    for row, expected_row in zip(
        get_sorted_rows(actual), get_sorted_rows(expected), strict=False
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted

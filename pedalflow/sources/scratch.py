"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_BYTES = 16 << 20

_SCOPE: ContextVar["Passes"] = ContextVar("scratch_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write."
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/pedalflow-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _current_scope() -> "Passes":
    return _SCOPE.get(Passes())


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back. The table lasts until the `scratch_scope` or application ends.

    This truncates the lineage and gives Spark accurate size statistics, so a later join broadcasts the table only if
    it is below the session's broadcast threshold and shuffles it otherwise.
    """
    return _current_scope().store(rows)


def lookup_table(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize the small side of a join, adding a broadcast hint only if its size is at most `max_bytes`.

    Size is estimated from the rows serialized as JSON, since compressed file size is a poor proxy for memory usage.
    """
    lookup_df = materialize(rows)
    size_bytes = (
        lookup_df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return F.broadcast(lookup_df) if size_bytes <= max_bytes else lookup_df


class Passes:
    """Tracks scratch tables so that an iterative job can delete those from earlier iterations."""

    def __init__(self) -> None:
        self._tables: dict[str, DataFrame] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a new tracked scratch table."""
        path = scratch_folder(rows.sparkSession)
        self._tables[path] = _write_and_read_back(rows, path)
        return self._tables[path]

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all tables created by `store` except `retained_dfs`."""
        for path, df in list(self._tables.items()):
            if not any(df is retained_df for retained_df in retained_dfs):
                file_system, hadoop_path = resolve_hadoop_path(
                    self._tables.pop(path).sparkSession, path
                )
                file_system.delete(hadoop_path, True)
                file_system.cancelDeleteOnExit(hadoop_path)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and delete all earlier tables."""
        latest_df = self.store(rows)
        self.keep_only(latest_df)
        return latest_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every table that this thread created with `materialize` inside the block."""
    scope = Passes()
    token = _SCOPE.set(scope)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        scope.keep_only()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        parent_scope = _current_scope()
        with scratch_scope():
            return parent_scope.store(step(*args, **kwargs))

    return wrapper


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the table on exit, so a stream does not accumulate one per micro-batch."""
    scope = Passes()
    try:
        yield scope.store(rows)
    finally:
        scope.keep_only()

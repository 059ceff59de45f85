"""Readers for input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalflow.schemas import INPUT_SCHEMAS
from pedalflow.sources.editions import TableSnapshots
from pedalflow.sources.folders import content_fingerprint
from pedalflow.sources.trip_loads import LOAD_COLUMN, TripLoads


def table_path(root: str, name: str) -> str:
    """Return the path of the named table under `root`."""
    return f"{root}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table with its schema from `INPUT_SCHEMAS`. `root` may be a warehouse directory."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    snapshots = TableSnapshots(spark, table_path(root, name))
    version = snapshots.current()
    if version and version.partition_column == LOAD_COLUMN:
        return TripLoads(spark, snapshots.path).read().selectExpr(*schema.names)
    path = snapshots.folder(version.edition) if version else snapshots.path
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def input_fingerprint(spark: SparkSession, root: str, name: str) -> str | None:
    """Return a fingerprint that changes whenever the input table does, or None if the table does not exist."""
    version = TableSnapshots(spark, table_path(root, name)).current()
    return (
        version.stamp if version else content_fingerprint(spark, table_path(root, name))
    )


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Arrow gives Spark size statistics and avoids starting a worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

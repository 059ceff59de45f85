"""Register the marts in the Spark catalog so that dashboards and other sessions can query them by name."""

from pedalflow.plans.models import MARTS
from pedalflow.sources.folders import qualify_path
from pedalflow.sources.warehouse import Warehouse


def publish_marts(warehouse: Warehouse, schema: str) -> None:
    """Register the stored marts as tables in `schema`, creating it if needed. Call again after a build.

    Each table points to a snapshot that later builds do not modify. Republishing writes a new snapshot and then
    updates the table location, so readers never see a partial write. A session that has already read a mart sees the
    new snapshot after `REFRESH TABLE`.
    """
    spark = warehouse.spark
    quoted = "`" + schema.replace("`", "``") + "`"
    snapshots = Warehouse(
        spark, f"{qualify_path(spark, warehouse.root)}/published/{schema}"
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted} LOCATION {{root}}", root=snapshots.root
    )
    for name in MARTS:
        columns = snapshots.publish(name, warehouse.read(name)).schema.toDDL()
        location = snapshots.table(name).location
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted}.{name} ({columns}) USING parquet LOCATION {{at}}",
            at=location,
        )
        spark.sql(f"ALTER TABLE {quoted}.{name} SET LOCATION {{at}}", at=location)

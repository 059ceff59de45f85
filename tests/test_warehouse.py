"""Tests for full and partial overwrites of warehouse tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pedalflow.sources import scratch
from pedalflow.sources.tables import small_table
from pedalflow.sources.warehouse import Layout, Warehouse
from tests.support import (
    list_data_files,
    get_sorted_rows,
    interrupt_after_each_storage_call,
)

JAN_5 = date(2022, 1, 5)
JAN_6 = date(2022, 1, 6)
FEB_1 = date(2022, 2, 1)


def make_dated_trips_df(spark, *rows):
    return small_table(spark, rows, "trip_date date, ride_id string")


@pytest.mark.parametrize("layout", Layout)
def test_replace_overwrites_all_rows_even_with_empty_input(spark, warehouse, layout):
    for rows in ([], [(JAN_5, "a"), (FEB_1, "b")], [(JAN_6, "c")], []):
        assert warehouse.table("t", layout).replace(
            make_dated_trips_df(spark, *rows)
        ) == len(rows)
        stored_df = Warehouse(spark, warehouse.root).read("t")
        assert (stored_df.columns, get_sorted_rows(stored_df)) == (
            ["trip_date", "ride_id"],
            rows,
        )


@pytest.mark.parametrize("layout", Layout)
def test_replace_dates_preserves_other_dates_and_clears_target_dates_without_rows(
    spark, warehouse, layout
):
    table = warehouse.table("t", layout)
    table.replace(make_dated_trips_df(spark, (JAN_5, "a"), (JAN_6, "b"), (FEB_1, "c")))
    table.replace_dates(make_dated_trips_df(spark, (JAN_5, "new")), [JAN_5, FEB_1])
    assert get_sorted_rows(table.read()) == [(JAN_5, "new"), (JAN_6, "b")]
    assert get_sorted_rows(table.read_dates([JAN_6, date(2030, 1, 1)])) == [
        (JAN_6, "b")
    ]


def test_merge_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    table = warehouse.table("t", Layout.MONTH)
    table.replace(
        make_dated_trips_df(
            spark, (JAN_5, "a"), (JAN_5, None), (JAN_6, "b"), (FEB_1, "c")
        )
    )
    february_files = list_data_files(table)["month=2022-02"]
    table.merge(
        make_dated_trips_df(spark, (JAN_6, None)),
        small_table(spark, [("a",), (None,)], "ride_id string"),
        [JAN_5, JAN_6],
    )
    assert get_sorted_rows(table.read()) == [(JAN_6, "b"), (JAN_6, None), (FEB_1, "c")]
    assert list_data_files(table)["month=2022-02"] == february_files


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.publish("t", spark.range(2))
    with pytest.raises(Exception, match="half-way"):
        warehouse.publish(
            "t",
            spark.range(100).where(
                F.assert_true(F.col("id") < 99, "half-way").isNull()
            ),
        )
    assert get_sorted_rows(Warehouse(spark, warehouse.root).read("t")) == [(0,), (1,)]


@pytest.mark.parametrize("layout", Layout)
def test_overwrite_is_atomic_at_every_interruption_point(
    spark, warehouse, monkeypatch, layout
):
    old_rows = [(JAN_5, "a"), (FEB_1, "b")]
    new_rows = [(JAN_5, "c"), (JAN_6, "d")]
    old_snapshot_df = warehouse.publish(
        "t", make_dated_trips_df(spark, *old_rows), layout
    )
    observed_states = []
    for _ in interrupt_after_each_storage_call(
        monkeypatch,
        lambda: Warehouse(spark, warehouse.root).publish(
            "t", make_dated_trips_df(spark, *new_rows)
        ),
    ):
        observed_states.append(
            get_sorted_rows(Warehouse(spark, warehouse.root).read("t"))
        )
        assert get_sorted_rows(old_snapshot_df) == old_rows
    assert observed_states == [old_rows, new_rows]


def test_publish_does_not_overwrite_non_warehouse_directory(spark, warehouse):
    spark.range(2).write.parquet(f"{warehouse.root}/t.parquet")
    with pytest.raises(ValueError, match="not a warehouse table"):
        warehouse.publish("t", spark.range(5))
    assert spark.read.parquet(f"{warehouse.root}/t.parquet").count() == 2


def test_put_overwrites_existing_batch(spark, warehouse):
    log = warehouse.log("l")
    for batch_id, row_count in ((2, 3), (10, 1), (2, 1), (11, 0)):
        log.put(batch_id, spark.range(row_count))
    assert (log.batches(), get_sorted_rows(log.read())) == (
        [2, 10, 11],
        [(0, 2), (0, 10)],
    )


def test_scratch_tables_are_written_to_checkpoint_dir_and_deleted_on_context_exit(
    spark,
):
    with scratch.materialized(spark.range(3)) as df:
        table_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.parent == Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert not table_dir.exists() and table_dir.parent.exists()


def test_rejects_cluster_session_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_folder(cluster_session)

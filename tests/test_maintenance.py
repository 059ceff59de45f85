"""Test incremental updates, corrections and the data quality check history."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pedalflow.plans import build, corrections, history, incremental
from pedalflow.plans.models import MONTHLY_LAYOUTS, DATED_MARTS, Models
from pedalflow.quality import checks
from pedalflow.quality.duplicates import duplicate_uploads
from pedalflow.schemas import INPUT_SCHEMAS
from pedalflow.sources.tables import small_table
from pedalflow.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    list_data_files,
    frame,
    make_weather_row,
    get_sorted_rows,
    interrupt_after_each_storage_call,
    trip,
    make_trip_on,
    write_inputs,
)


def test_out_of_order_and_replayed_batches_match_full_build(spark, warehouse, awkward):
    models = Models(spark, awkward, warehouse)
    full_build = Models(spark, awkward)
    raw_df = models["raw_trips"]
    for batch_id in (0, 1, 1, 2, 0):
        batch_df = raw_df.where(F.pmod(F.hash(*raw_df.columns), F.lit(3)) == batch_id)
        incremental.update_dated_marts(models, batch_df, batch_id)
        incremental.merge_clean_trips(warehouse, batch_df, batch_id)
    for name in ("stg_trips", *DATED_MARTS):
        assert_tables_equal(warehouse.read(name), full_build[name])
    assert incremental.merge_clean_trips(warehouse, raw_df, 3).rides.isEmpty()
    assert_tables_equal(warehouse.read("stg_trips"), full_build["stg_trips"])


def test_late_duplicate_rewrites_only_its_old_and_new_date_partitions(
    spark, warehouse, tmp_path
):
    models = Models(spark, write_inputs(tmp_path / "inputs"), warehouse)
    initial_df = frame(
        spark,
        "raw_trips",
        [make_trip_on("moves", "2022-01-05"), make_trip_on("stays", "2022-01-06")],
    )
    incremental.update_dated_marts(models, initial_df, 0)
    files_before = {
        name: list_data_files(warehouse.table(name)) for name in DATED_MARTS
    }

    changes = incremental.update_dated_marts(
        models, frame(spark, "raw_trips", [make_trip_on("moves", "2022-01-04")]), 1
    )
    assert changes.dates == [date(2022, 1, 4), date(2022, 1, 5)]
    for name in DATED_MARTS:
        assert get_sorted_rows(warehouse.read(name), "trip_date", "rides") == [
            (date(2022, 1, 4), 1),
            (date(2022, 1, 6), 1),
        ]
        assert (
            list_data_files(warehouse.table(name))["day=2022-01-06"]
            == files_before[name]["day=2022-01-06"]
        )


def test_merge_reports_inserts_updates_and_deletes(spark, warehouse):
    initial_rows = [
        trip(None),
        trip("deleted"),
        trip("kept"),
        trip("blocked", "2022-01-01", None),
    ]
    incoming_rows = [
        make_trip_on(None, "2021-12-31"),
        trip("deleted", "2022-01-01", None),
        *map(trip, ("kept", "blocked", "new")),
    ]
    incremental.merge_clean_trips(warehouse, frame(spark, "raw_trips", initial_rows), 0)
    changes = incremental.merge_clean_trips(
        warehouse, frame(spark, "raw_trips", incoming_rows), 1
    )
    change_types = get_sorted_rows(changes.summary(), "ride_id", "change_type")
    assert change_types == [("deleted", "delete"), ("new", "insert"), (None, "update")]
    assert get_sorted_rows(warehouse.read("stg_trips"), "ride_id") == [
        ("kept",),
        ("new",),
        (None,),
    ]


def test_merge_retry_recovers_from_every_failure_point(spark, warehouse, monkeypatch):
    initial_rows = [trip("stays"), trip("moves"), make_trip_on("goes", "2022-01-06")]
    incoming_df = frame(
        spark,
        "raw_trips",
        [make_trip_on("moves", "2022-01-04"), trip("goes", "2022-01-01", None)],
    )
    incremental.merge_clean_trips(warehouse, frame(spark, "raw_trips", initial_rows), 0)
    copy_paths = []

    def merge_into_warehouse_copy():
        copy_paths.append(
            shutil.copytree(warehouse.root, f"{warehouse.root}-{len(copy_paths)}")
        )
        incremental.merge_clean_trips(Warehouse(spark, copy_paths[-1]), incoming_df, 1)

    for _ in interrupt_after_each_storage_call(monkeypatch, merge_into_warehouse_copy):
        restarted_warehouse = Warehouse(spark, copy_paths[-1])
        incremental.merge_clean_trips(restarted_warehouse, incoming_df, 1)
        merged = get_sorted_rows(
            restarted_warehouse.read("stg_trips"), "ride_id", "trip_date"
        )
        assert merged == [("moves", date(2022, 1, 4)), ("stays", date(2022, 1, 5))]
    assert len(copy_paths) > 5


def test_backfill_rewrites_one_month_and_restatement_preserves_ride_counts(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), MONTHLY_LAYOUTS)
    trips = [
        make_trip_on("february", "2022-02-28"),
        make_trip_on("claimed", "2022-03-01"),
        make_trip_on("march", "2022-03-31"),
    ]
    late_trips = [
        make_trip_on("claimed", "2022-02-28"),
        make_trip_on("late", "2022-03-31"),
        make_trip_on("april", "2022-04-01"),
    ]
    weather = [
        make_weather_row("2022-02-28T08:00"),
        make_weather_row("2022-03-31T08:00"),
    ]
    models = Models(
        spark,
        write_inputs(tmp_path / "then", raw_trips=trips, raw_weather=weather),
        warehouse,
    )
    with pytest.raises(ValueError, match="build fct_daily_demand first"):
        corrections.backfill_month(models, date(2022, 3, 1))
    build.build_models(models)
    february_files = list_data_files(warehouse.table("fct_daily_demand"))[
        "month=2022-02"
    ]

    pq.write_table(
        make_arrow_table(trips + late_trips, INPUT_SCHEMAS["raw_trips"]),
        f"{models.folder}/raw_trips.parquet",
    )
    schema = models["stg_weather"].schema.toDDL()
    revision_df = small_table(
        spark, [(datetime(2022, 3, 31, 8), 25.0, None, 1.0, 1.0)], schema
    )
    for expect_restated in (True, False):
        corrections.backfill_month(models, date(2022, 3, 15))
        restated_df = corrections.restate_weather(models, revision_df)
        assert get_sorted_rows(restated_df, "rides", "restated") == [
            (1, False),
            (2, expect_restated),
        ]
    for name in DATED_MARTS:
        assert get_sorted_rows(
            warehouse.read(name), "trip_date", "rides", "avg_temp_c", "precip_bucket"
        ) == [
            (date(2022, 2, 28), 1, 10.0, "none"),
            (date(2022, 3, 31), 2, 25.0, "heavy"),
        ]
    assert (
        list_data_files(warehouse.table("fct_daily_demand"))["month=2022-02"]
        == february_files
    )


def test_double_load_repair_is_idempotent(spark, warehouse, awkward):
    corrections.repair_double_load(warehouse, Models(spark, awkward)["raw_trips"])
    rerun_report = corrections.repair_double_load(
        warehouse, warehouse.read("raw_trips_repaired")
    ).collect()
    assert rerun_report and all(
        row.loads == 1 and row.rows_before == row.rows_after for row in rerun_report
    )


def test_upload_is_duplicate_only_if_all_rows_match(spark):
    a = trip("a", start_lat=None, start_lng="1")
    b = trip("b")
    files = {
        "1 original": [a, a, b],
        "2 reordered": [b, a, a],
        "3 other repeats": [a, b, b],
        "4 null moved": [a, a | {"start_lat": "1", "start_lng": None}, b],
    }
    raw_df = frame(
        spark,
        "raw_trips",
        [row | {"source_file": name} for name, rows in files.items() for row in rows],
    )
    duplicates_df = duplicate_uploads(raw_df).where("is_repeat")
    assert get_sorted_rows(duplicates_df, "source_file", "first_file") == [
        ("2 reordered", "1 original")
    ]


def test_not_null_counts_rows_and_other_checks_count_distinct_values(spark):
    df = small_table(
        spark,
        [(value,) for value in ("a", "a", "a", "b", "b", "A", None, None)],
        "v string",
    )
    quality_checks = [
        checks.unique("t", "v"),
        checks.not_null("t", "v"),
        checks.accepted_values("t", "v", ["a", "A"]),
    ]
    report = checks.run_checks({"t": df}, quality_checks)
    assert get_sorted_rows(report.results, "test", "failures") == [
        ("accepted_values", 1),
        ("not_null", 2),
        ("unique", 2),
    ]
    assert report.failed == quality_checks
    assert checks.run_checks({"t": df.limit(0)}, quality_checks).passed


def test_history_alerts_once_per_new_check_failure(spark, warehouse):
    def run_not_null_check(*values):
        df = small_table(spark, [(value,) for value in values], "v string")
        return checks.run_checks({"t": df}, [checks.not_null("t", "v")]).results

    for values in ([None], [None, None], ["fine"], [None]):
        history.record_run(warehouse, run_not_null_check(*values))
    history.record_run(warehouse, run_not_null_check(None), run_id=3)
    assert get_sorted_rows(
        history.read_history(warehouse),
        "run_id",
        "failures",
        "previous_failures",
        "newly_failing",
    ) == [
        (1, 1, None, True),
        (2, 2, 1, False),
        (3, 0, 2, False),
        (4, 1, 0, True),
    ]
    assert get_sorted_rows(warehouse.log("test_alerts", "run_id").read(), "run_id") == [
        (1,),
        (4,),
    ]

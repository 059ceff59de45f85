"""Tests that jobs reuse intermediate results instead of rescanning their input."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from pedalflow.operators.marts import daily_rides
from pedalflow.plans import corrections
from pedalflow.plans.build import build_models, store_models
from pedalflow.plans.incremental import update_daily_counts
from pedalflow.plans.models import MARTS, Models
from pedalflow.sources.ride_index import RideIndex
from pedalflow.sources.scratch import CHECKPOINT_SETTING
from pedalflow.sources.trip_loads import Load
from pedalflow.sources.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    frame,
    make_weather_row,
    get_sorted_rows,
    trip,
    make_trip_on,
    write_inputs,
)

LATE_LOAD_METADATA = {"source_file": "late.csv", "loaded_at": datetime(2022, 9, 1)}
# The null, duplicate and unparseable values in these loads are synthetic test data.
FIRST_LOAD = [
    *map(trip, ("stays", "twice", "twice", "moves", "goes", None, None)),
    trip("no rider", member_casual=None),
    trip("unreadable", started_at="soon"),
    make_trip_on("far off", "2022-03-01"),
]
LATE_LOAD = [
    *[make_trip_on("moves", "2022-01-01", member_casual="casual", **LATE_LOAD_METADATA)]
    * 2,
    trip("goes", "2022-01-01", None, **LATE_LOAD_METADATA),
    trip(None, "2022-01-05 07:50:00", **LATE_LOAD_METADATA),
    trip("unreadable", **LATE_LOAD_METADATA),
    trip("", **LATE_LOAD_METADATA),
]


@pytest.fixture
def reads(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(
        tmp_path / "in",
        raw_trips=FIRST_LOAD + LATE_LOAD,
        raw_weather=[make_weather_row("2022-01-05T08:00")],
    )


@pytest.fixture
def built(spark, warehouse, inputs):
    input_models = Models(spark, inputs)
    warehouse.trip_loads.append(Load.of(input_models["raw_trips"]))
    for name in ("raw_weather", "raw_holidays"):
        warehouse.publish(name, input_models[name])
    build_models(Models.of(warehouse))
    return warehouse


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the rows of `df` unchanged, incrementing `read_counter` each time a job reads one."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.mark.parametrize("rows", [FIRST_LOAD, []], ids=["odd", "empty"])
def test_build_scans_raw_trips_override_only_to_write_stg_trips(
    spark, warehouse, inputs, reads, rows
):
    raw_df = frame(spark, "raw_trips", rows)
    store_models(
        Models(spark, inputs, Warehouse(spark)).using(
            raw_trips=with_read_counter(raw_df, reads)
        ),
        ["stg_trips"],
    )
    staging_reads, reads.value = reads.value, 0
    build_models(
        Models(spark, inputs, warehouse).using(
            raw_trips=with_read_counter(raw_df, reads)
        )
    )
    assert reads.value == staging_reads
    for name in MARTS:
        assert_tables_equal(
            warehouse.read(name), Models(spark, inputs).using(raw_trips=raw_df)[name]
        )
    assert all(
        map(Models(spark, inputs, warehouse).is_stale, ("stg_trips", "hourly_rides"))
    )


def test_model_override_takes_precedence_over_stored_model(spark, warehouse, inputs):
    models = Models(spark, inputs, warehouse)
    build_models(models.using(stg_trips=models["stg_trips"].where("ride_id = 'moves'")))
    assert get_sorted_rows(
        warehouse.read("fct_daily_demand"), "member_casual", "rides"
    ) == [("casual", 1)]


def test_withdrawal_pushes_down_file_filter_and_scans_for_duplicates_once(
    spark, built, reads, monkeypatch, capsys
):
    withdrawn_log = built.log(corrections.WITHDRAWN_TABLE)
    original_read = built.trip_loads.read
    original_put = withdrawn_log.put

    def explain_and_put(batch, rows):
        rows.explain("formatted")
        return original_put(batch, rows)

    monkeypatch.setattr(
        built.trip_loads, "read", lambda: with_read_counter(original_read(), reads)
    )
    monkeypatch.setattr(withdrawn_log, "put", explain_and_put)
    corrections.withdraw_loads(built, frame(spark, "raw_trips", LATE_LOAD))
    assert reads.value == len(FIRST_LOAD)
    assert re.search(r"PushedFilters: .*source_file,late\.csv", capsys.readouterr().out)


@pytest.mark.parametrize(
    "listed", [corrections.MAX_LISTED_LOADS, 0], ids=["few loads", "too many to list"]
)
def test_withdraws_only_specified_loads_including_invalid_rows(
    spark, built, inputs, monkeypatch, listed
):
    monkeypatch.setattr(corrections, "MAX_LISTED_LOADS", listed)
    unknown_loads = [
        LATE_LOAD_METADATA | {"source_file": "trips.csv"},
        LATE_LOAD_METADATA | {"source_file": None},
    ]
    for loads, expected_rows in (
        ([], []),
        ([*unknown_loads, LATE_LOAD_METADATA, LATE_LOAD_METADATA], LATE_LOAD),
    ):
        corrections.withdraw_loads(built, frame(spark, "raw_trips", loads))
        withdrawn_df = (
            built.log(corrections.WITHDRAWN_TABLE).read().select(*LATE_LOAD[0])
        )
        assert_tables_equal(withdrawn_df, frame(spark, "raw_trips", expected_rows))
    expected_models = Models(spark, inputs).using(
        raw_trips=frame(spark, "raw_trips", FIRST_LOAD)
    )
    for name in ("stg_trips", *MARTS):
        assert_tables_equal(built.read(name), expected_models[name])


def test_batch_looks_up_rides_once_and_cleans_up_scratch_tables(
    spark, warehouse, inputs, reads, monkeypatch
):
    original_lookup = RideIndex.lookup
    scratch_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    monkeypatch.setattr(
        RideIndex,
        "lookup",
        lambda index, rides: with_read_counter(original_lookup(index, rides), reads),
    )
    tables_before = set(scratch_dir.iterdir())
    for batch_id, rows in enumerate([FIRST_LOAD, [], LATE_LOAD]):
        update_daily_counts(warehouse, frame(spark, "raw_trips", rows), batch_id)
    assert_tables_equal(
        warehouse.read("daily_ride_counts"),
        daily_rides(Models(spark, inputs)["stg_trips"]),
    )
    assert set(scratch_dir.iterdir()) == tables_before
    assert reads.value == len(
        {row["ride_id"] for row in FIRST_LOAD} & {row["ride_id"] for row in LATE_LOAD}
    )

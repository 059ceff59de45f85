"""Tests that rides without duplicates skip the shuffles needed only for duplicated or updated rides.

Station names are synthetic random strings, sized so that row data dominates the shuffle bytes.
"""

from datetime import datetime
from random import Random

import pytest

from pedalflow.operators.rejects import get_rejected_rows
from pedalflow.operators.trips import clean_trips
from pedalflow.plans.build import build_models, store_models
from pedalflow.plans.corrections import withdraw_loads
from pedalflow.plans.incremental import merge_clean_trips
from pedalflow.plans.models import Models
from pedalflow.quality.duplicates import conflicting_duplicates
from pedalflow.sources.trip_loads import Load
from tests.support import (
    assert_tables_equal,
    frame,
    get_sorted_rows,
    measure_shuffle_bytes,
    trip,
)

RIDES, NAME_BYTES = 2000, 2000
TOTAL_PAYLOAD_BYTES = RIDES * NAME_BYTES
LATE_LOAD_METADATA = {"source_file": "late.csv", "loaded_at": datetime(2022, 9, 1)}


@pytest.fixture
def first_load(spark):
    rng = Random(1)
    rows = [
        trip(f"r{n}", start_station_name=rng.randbytes(NAME_BYTES // 2).hex())
        for n in range(RIDES)
    ]
    return frame(
        spark, "raw_trips", [*rows, trip(None), trip("endless", ended_at=None)]
    )


@pytest.fixture
def late_load(spark):
    return frame(
        spark,
        "raw_trips",
        [
            trip(ride_id, "2022-01-05 07:50:00", **LATE_LOAD_METADATA)
            for ride_id in ("r1", None, "new")
        ],
    )


def test_finds_rejected_rows_without_shuffling_valid_rows(spark, first_load, late_load):
    raw_df, results = first_load.union(late_load), []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(get_rejected_rows(raw_df).toArrow())
    )
    assert shuffle_bytes < TOTAL_PAYLOAD_BYTES / 10
    expected = {("endless", "missing_end"), ("r1", "duplicate"), (None, "duplicate")}
    assert set(get_sorted_rows(results[0], "ride_id", "outcome")) == expected and len(
        results[0]
    ) == len(expected)


def test_withdrawal_does_not_shuffle_unaffected_raw_rows_or_clean_trips(
    spark, warehouse, first_load, late_load
):
    warehouse.trip_loads.append(Load.of(first_load.union(late_load)))
    for name in ("raw_weather", "raw_holidays"):
        warehouse.publish(name, frame(spark, name, []))
    build_models(Models.of(warehouse))
    assert (
        measure_shuffle_bytes(spark, lambda: withdraw_loads(warehouse, late_load))
        < TOTAL_PAYLOAD_BYTES / 10
    )
    assert_tables_equal(warehouse.read("stg_trips"), clean_trips(first_load))


def test_finds_conflicting_duplicates_without_shuffling_unique_rides(
    spark, first_load, late_load
):
    raw_df = first_load.union(late_load)
    conflicts = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: conflicts.extend(get_sorted_rows(conflicting_duplicates(raw_df))),
        )
        < TOTAL_PAYLOAD_BYTES / 10
    )
    assert conflicts == [("r1", 2, 2, 2, "start_station_name,started_at", False)]


def test_unique_rides_are_shuffled_only_by_date_on_build_and_never_on_stale_read(
    spark, warehouse, first_load, late_load
):
    warehouse.trip_loads.append(Load.of(first_load))
    assert (
        measure_shuffle_bytes(
            spark, lambda: store_models(Models.of(warehouse), ["stg_trips"])
        )
        < 1.3 * TOTAL_PAYLOAD_BYTES
    )
    warehouse.trip_loads.append(Load.of(late_load))
    results = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.append(Models.of(warehouse)["stg_trips"].toArrow())
        )
        < TOTAL_PAYLOAD_BYTES / 10
    )
    assert_tables_equal(results[0], clean_trips(first_load.union(late_load)))


def test_merge_shuffles_new_rides_only_by_date(spark, warehouse, first_load, late_load):
    merge_clean_trips(warehouse, late_load, 0)
    assert (
        measure_shuffle_bytes(
            spark, lambda: merge_clean_trips(warehouse, first_load, 1)
        )
        < 1.3 * TOTAL_PAYLOAD_BYTES
    )
    assert_tables_equal(
        warehouse.read("stg_trips"), clean_trips(first_load.union(late_load))
    )

"""Tests for the individual trip cleaning rules."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pedalflow.operators.rejects import get_rejected_rows
from pedalflow.operators.trips import (
    DEDUP_ORDER,
    deduplicate_trips,
    clean_trips,
    clean_trips_between,
    cast_trips,
)
from pedalflow.quality.clock_changes import dst_affected_rides
from pedalflow.sources.tables import read_input
from tests.support import assert_tables_equal, frame, get_sorted_rows, trip

HALF_MINUTE = {"started_at": "2022-01-05 08:00:00", "ended_at": "2022-01-05 08:00:30"}
ROWS = [
    trip("plain", member_casual=" Member "),
    trip("short loop", **HALF_MINUTE, end_station_id="s1"),
    trip("short, end unknown", **HALF_MINUTE, end_station_id=None),
    trip(
        "short, dockless",
        **HALF_MINUTE,
        start_station_id=None,
        start_station_name=None,
        end_station_id=None
    ),
    trip("short hop", **HALF_MINUTE),
    trip("24 boundaries", "2022-01-05 00:00:00", "2022-01-06 00:59:59"),
    trip("25 boundaries", "2022-01-05 00:59:00", "2022-01-06 01:00:00"),
    trip("no length", ended_at="2022-01-05 08:00:00"),
    trip("unreadable", started_at="soon"),
    trip("one readable copy", started_at="soon"),
    trip("one readable copy"),
    trip("earliest copy invalid", ended_at=None),
    trip("earliest copy invalid", "2022-01-05 10:00:00", "2022-01-05 10:20:00"),
    trip("half a position", start_lat=None),
    trip("blank name, far north", start_lat="42.2", start_station_name="  "),
    trip("over the spring change", "2022-03-13 01:50:00", "2022-03-13 03:10:00"),
    trip("in the skipped hour", "2022-03-13 02:30:00", "2022-03-13 02:40:00"),
    trip("over the autumn change", "2021-11-07 01:50:00", "2021-11-07 01:10:00"),
    trip("a fifth of a second", "2022-01-08 09:00:00.9", "2022-01-08 09:00:01.1"),
    trip("over midnight", "2022-01-09 23:30:00", "2022-01-10 00:10:00"),
    trip(None, "2022-01-08 09:00:00", "2022-01-08 09:20:00"),
    trip(None, "2022-01-08 10:00:00", "2022-01-08 10:20:00"),
]
EXPECTED_CLEAN_TRIPS = {
    "plain": {
        "trip_duration_min": 20.0,
        "day_of_week": "Wed",
        "is_weekend": False,
        "member_casual": "member",
    },
    "short, dockless": {"trip_duration_min": 0.5, "station_missing": True},
    "short hop": {"geo_bad": False},
    "24 boundaries": {"trip_duration_min": 1499.983333},
    "one readable copy": {"started_at": datetime(2022, 1, 5, 8)},
    "half a position": {"geo_bad": None},
    "blank name, far north": {
        "geo_bad": True,
        "station_missing": False,
        "start_station_name": "",
    },
    "over the spring change": {"trip_duration_min": 80.0, "day_of_week": "Sun"},
    "in the skipped hour": {"trip_hour": datetime(2022, 3, 13, 2)},
    "a fifth of a second": {"trip_duration_min": 0.016667},
    "over midnight": {"trip_date": date(2022, 1, 9), "is_weekend": True},
    None: {"started_at": datetime(2022, 1, 8, 9)},
}


@pytest.fixture(scope="module")
def raw(spark):
    return frame(spark, "raw_trips", ROWS)


def test_keeps_valid_rides_with_expected_values(raw):
    clean_rows = clean_trips(raw).collect()
    assert {
        row.ride_id: {
            column: row[column] for column in EXPECTED_CLEAN_TRIPS.get(row.ride_id, ())
        }
        for row in clean_rows
    } == EXPECTED_CLEAN_TRIPS


def test_rejects_invalid_and_duplicate_rows_with_reason(raw):
    assert get_sorted_rows(get_rejected_rows(raw), "ride_id", "outcome") == [
        ("25 boundaries", "too_long"),
        ("earliest copy invalid", "duplicate"),
        ("earliest copy invalid", "missing_end"),
        ("no length", "not_after_start"),
        ("one readable copy", "duplicate"),
        ("over the autumn change", "not_after_start"),
        ("short loop", "false_start"),
        ("short, end unknown", "false_start"),
        ("unreadable", "missing_start"),
        (None, "duplicate"),
    ]


def test_dedup_keeps_exactly_one_of_many_identical_rows(spark):
    duplicates_df = frame(spark, "raw_trips", [trip("same")] * 500).repartition(7)
    assert get_sorted_rows(
        get_rejected_rows(duplicates_df).groupBy("outcome").count()
    ) == [("duplicate", 499)]


def test_dedup_orders_nulls_last_in_every_tiebreak_column(spark):
    rows = [
        row
        for column in DEDUP_ORDER
        for row in (trip(column) | {column: None}, trip(column))
    ]
    deduplicated_df = deduplicate_trips(cast_trips(frame(spark, "raw_trips", rows)))
    assert get_sorted_rows(deduplicated_df.dropna(), "ride_id", "copies") == sorted(
        (column, 2) for column in DEDUP_ORDER
    )


def test_dedup_breaks_ties_on_typed_values_not_raw_strings(spark):
    rows = [
        trip("r", start_lat="100", member_casual="casual"),
        trip("r", "2022-01-05T08:00", start_lat="41"),
    ]
    assert get_sorted_rows(
        clean_trips(frame(spark, "raw_trips", rows)), "start_lat", "member_casual"
    ) == [(41.0, "member")]


def test_cleaning_is_invariant_to_row_order_and_exact_duplicates(spark, awkward):
    raw_df = read_input(spark, awkward, "raw_trips")
    assert_tables_equal(
        clean_trips(
            raw_df.union(raw_df).repartition(5).sortWithinPartitions(F.rand(1))
        ),
        clean_trips(raw_df),
    )


def test_union_of_adjacent_date_ranges_matches_full_result(spark, awkward):
    raw_df = read_input(spark, awkward, "raw_trips")
    split_date = date(2022, 1, 1)
    combined_df = clean_trips_between(raw_df, date.min, split_date).union(
        clean_trips_between(raw_df, split_date, date.max)
    )
    assert_tables_equal(combined_df, clean_trips(raw_df))


def test_computes_true_duration_for_rides_spanning_dst_transition(spark):
    rows = [
        *ROWS,
        trip("all night in autumn", "2021-11-07 00:30:00", "2021-11-07 02:30:00"),
        trip(
            "backwards before the change", "2021-11-07 01:10:00", "2021-11-07 00:50:00"
        ),
        trip("backwards in spring", "2022-03-13 02:50:00", "2022-03-13 02:10:00"),
        trip("within the repeated hour", "2021-11-07 01:10:00", "2021-11-07 01:20:00"),
    ]
    affected_df = dst_affected_rides(
        deduplicate_trips(cast_trips(frame(spark, "raw_trips", rows)))
    )
    assert get_sorted_rows(
        affected_df, "ride_id", "apparent_seconds", "true_seconds", "outcome"
    ) == [
        ("all night in autumn", 7200, 10800, "kept"),
        ("over the autumn change", -2400, 1200, "not_after_start"),
        ("over the spring change", 4800, 1200, "kept"),
    ]

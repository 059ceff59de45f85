"""Test loading CSV folders into the raw tables. The malformed lines are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from pedalflow.plans import load
from pedalflow.plans.models import Models
from pedalflow.schemas import WEATHER_FIELDS
from pedalflow.sources.editions import TableSnapshots
from pedalflow.sources.warehouse import Warehouse
from pedalflow.streaming import arrivals
from tests.support import (
    make_weather_row,
    get_sorted_rows,
    interrupt_after_each_storage_call,
    trip,
    write_csv,
)


def read_stored_rides(warehouse):
    return get_sorted_rows(
        Models(warehouse.spark, warehouse.root)["raw_trips"], "source_file", "ride_id"
    )


def load_with_new_warehouse(warehouse, folder, **options):
    return load.load_new_trips(
        Warehouse(warehouse.spark, warehouse.root), str(folder), **options
    )


def test_load_is_idempotent_by_file_name(warehouse, tmp_path):
    folder = tmp_path / "trips"
    folder.mkdir()
    assert (
        load_with_new_warehouse(warehouse, folder),
        read_stored_rides(warehouse),
    ) == ((0, 0, 0), [])

    write_csv(folder / "a.csv", [trip("1"), "too,short"])
    write_csv(folder / "header only.csv", [])
    assert load_with_new_warehouse(warehouse, folder) == (2, 1, 1)

    write_csv(folder / "a.csv", [trip("rewritten")])
    write_csv(folder / "b.csv", [trip("1")])
    assert load_with_new_warehouse(warehouse, folder) == (1, 1, 0)
    assert load_with_new_warehouse(warehouse, folder) == (0, 0, 0)
    assert read_stored_rides(warehouse) == [("a.csv", "1"), ("b.csv", "1")]
    assert get_sorted_rows(load.loaded_file_counts(warehouse)) == [
        ("a.csv", 2, 1, 1, 1),
        ("b.csv", 3, 1, 0, 1),
        ("header only.csv", 2, 0, 0, 0),
    ]


@pytest.mark.parametrize("recorded_loads", [0, 1])
def test_failure_between_write_and_commit_creates_no_duplicates(
    warehouse, tmp_path, monkeypatch, recorded_loads
):
    for name in "abc":
        write_csv(tmp_path / "trips" / f"{name}.csv", [trip(name)])
    original_publish = TableSnapshots.publish

    def publish_or_fail(*args):
        if warehouse.trip_loads.count() == recorded_loads:
            raise InterruptedError
        return original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableSnapshots, "publish", publish_or_fail)
        load_with_new_warehouse(warehouse, tmp_path / "trips", files_per_load=1)
    assert not recorded_loads or read_stored_rides(warehouse) == [("a.csv", "a")]
    assert (
        load_with_new_warehouse(warehouse, tmp_path / "trips").files
        == 3 - recorded_loads
    )
    assert read_stored_rides(warehouse) == [
        ("a.csv", "a"),
        ("b.csv", "b"),
        ("c.csv", "c"),
    ]


def test_reload_overwrites_previous_loads_and_incremental_loads_resume(
    warehouse, tmp_path
):
    for name in "ab":
        write_csv(tmp_path / "old" / f"{name}.csv", [trip("old")])
    load_with_new_warehouse(warehouse, tmp_path / "old", files_per_load=1)
    write_csv(tmp_path / "new" / "a.csv", [trip("new")])
    load.reload_trips(warehouse, str(tmp_path / "new"))
    write_csv(tmp_path / "new" / "b.csv", [trip("newer")])
    load_with_new_warehouse(warehouse, tmp_path / "new")
    assert read_stored_rides(warehouse) == [("a.csv", "new"), ("b.csv", "newer")]


def test_failed_reload_preserves_rows_even_without_source_files(warehouse, tmp_path):
    write_csv(tmp_path / "archived" / "a.csv", [trip("a")])
    load_with_new_warehouse(warehouse, tmp_path / "archived")
    with pytest.raises(FileNotFoundError, match="misspelled"):
        load.reload_trips(warehouse, str(tmp_path / "misspelled"))
    write_csv(tmp_path / "trips" / "b.csv", [trip("b")])
    load_with_new_warehouse(warehouse, tmp_path / "trips")
    assert read_stored_rides(warehouse) == [("a.csv", "a"), ("b.csv", "b")]


def test_reload_is_atomic_at_every_failure_point(warehouse, tmp_path, monkeypatch):
    for version in ("old", "new"):
        for name in "ab":
            write_csv(tmp_path / version / f"{name}.csv", [trip(version)])
    load_with_new_warehouse(warehouse, tmp_path / "old", files_per_load=1)
    interrupted_runs = interrupt_after_each_storage_call(
        monkeypatch,
        lambda: load.reload_trips(warehouse, str(tmp_path / "new"), files_per_load=1),
    )
    old_rows, new_rows = (
        [("a.csv", version), ("b.csv", version)] for version in ("old", "new")
    )
    assert [read_stored_rides(warehouse) for _ in interrupted_runs] == [
        old_rows
    ] * 4 + [new_rows]


def test_load_quarantine_and_stream_agree_on_subfolders_hidden_files_and_carriage_returns(
    warehouse, csv_folders
):
    names = ["2022/01/trips.csv", "2022/02/_trips.csv", "2022/02/trips.csv"]
    relay_log = warehouse.log("relay")
    sink_log = warehouse.log("streamed")
    for name in [*names, names[1]]:
        write_csv(
            Path(csv_folders.trips, name),
            [trip(name, start_station_name="North,\rGate"), "too,short"],
        )
        load_with_new_warehouse(warehouse, csv_folders.trips)
        stream_df = arrivals.trip_file_stream(csv_folders.trips, relay_log)
        arrivals.start(
            stream_df,
            warehouse,
            "copy",
            lambda batch_df, batch_id: sink_log.put(batch_id, batch_df),
            None,
        ).awaitTermination()

    for df in (warehouse.trip_loads.read(), sink_log.read()):
        actual = get_sorted_rows(
            df.where("source_file != 'january.csv'"),
            "source_file",
            "ride_id",
            "start_station_name",
        )
        assert actual == [(name, name, "North,\rGate") for name in names]
    rejects = get_sorted_rows(
        warehouse.trip_loads.rejects(), "source_file", "line_text"
    )
    quarantined_df = load.quarantine_rejects(warehouse, csv_folders).where(
        "folder = 'trips'"
    )
    assert rejects[:3] == [(name, "too,short") for name in names]
    assert rejects == get_sorted_rows(quarantined_df, "file_name", "line_text")


def test_every_line_is_either_loaded_or_quarantined(warehouse, csv_folders):
    for _ in range(2):
        audit_df = load.reload_raw(warehouse, csv_folders)
        assert get_sorted_rows(audit_df) == [
            ("holidays", 1, 1, 0),
            ("trips", 1, 2, 2),
            ("weather", 1, 1, 1),
        ]
    assert get_sorted_rows(
        load.quarantine_rejects(warehouse, csv_folders),
        "folder",
        "line_text",
        "file_rejects",
    ) == [
        ("trips", '"cut short', 2),
        ("trips", "too,short", 2),
        ("weather", "too,short", 1),
    ]
    assert warehouse.read("quarantine").count() == 3


def test_most_recently_modified_weather_file_takes_precedence(warehouse, tmp_path):
    for name, temp, mtime in (("revision.csv", "20", 86_400), ("year.csv", "10", 0)):
        write_csv(
            tmp_path / "weather" / name,
            [make_weather_row("2022-01-05T08:00", temp)],
            WEATHER_FIELDS,
        )
        os.utime(tmp_path / "weather" / name, (mtime, mtime))
    load.reload_weather(warehouse, str(tmp_path / "weather"))
    assert get_sorted_rows(warehouse.read("raw_weather"), "_ingested_at") == [
        (datetime(1970, 1, 1),),
        (datetime(1970, 1, 2),),
    ]
    assert get_sorted_rows(Models.of(warehouse)["stg_weather"], "temp_c") == [(20.0,)]

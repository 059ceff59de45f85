"""Tests for the CLI, run in-process on the shared test Spark session."""

from datetime import date
from pathlib import Path

import pytest

from pedalflow.cli import main
from pedalflow.plans.history import read_history
from tests.support import get_sorted_rows, trip, write_csv


def test_exit_code_reflects_quality_checks_and_runs_are_recorded(
    warehouse, csv_folders, services, capsys
):
    command = ["run", warehouse.root, "--trips", csv_folders.trips, "--retries", "0"]
    assert (
        main([*command, "--services", services.weather_url, services.holiday_url]) == 0
    )

    write_csv(Path(csv_folders.trips) / "more.csv", [trip(None)])
    assert main([*command, "--responses", warehouse.root]) == 1
    assert "FAILED not_null of stg_trips.ride_id" in capsys.readouterr().out
    assert main(["restate", warehouse.root, "--since", "2022-01-01"]) == 0
    assert "0 rows of the daily mart restated" in capsys.readouterr().out
    assert get_sorted_rows(
        read_history(warehouse).where("newly_failing").groupBy("run_id").count()
    ) == [(2, 2)]


def test_steps_can_be_run_individually(warehouse, csv_folders):
    folder_args = [
        argument
        for source, folder in csv_folders._asdict().items()
        for argument in (f"--{source}", folder)
    ]
    steps = [
        ["reload", *folder_args],
        ["quarantine", *folder_args],
        ["load", "--trips", csv_folders.trips],
        ["build", "--by-month"],
        ["backfill", "--month", "2022-01"],
        ["withdraw", "--files", "never loaded.csv"],
        ["publish", "--schema", "step_by_step"],
        ["stream", "alerts", "--trips", csv_folders.trips],
        ["test"],
    ]
    for command, *options in steps:
        assert main([command, warehouse.root, *options]) == 0
    assert get_sorted_rows(
        warehouse.read("fct_daily_demand"), "rides", "avg_temp_c", "is_holiday"
    ) == [(2, 10.0, True)]


def test_query_accepts_parameters_and_saves_results(spark, city, tmp_path):
    period_args = ["--start", "2022-03-01", "--end", "2022-03-02"]
    assert (
        main(
            [
                "query",
                "clean_trips_in_period",
                city,
                *period_args,
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert set(
        get_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "trip_date")
    ) == {(date(2022, 3, 1),)}


def test_run_without_trips_exits_with_error(warehouse, tmp_path, capsys):
    write_csv(tmp_path / "trips" / "header only.csv", [])
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "run",
                warehouse.root,
                "--trips",
                str(tmp_path / "trips"),
                "--responses",
                warehouse.root,
            ]
        )
    assert "trips must be loaded first" in capsys.readouterr().err

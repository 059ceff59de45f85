"""Tests for model builds and end-to-end pipeline runs."""

from datetime import date
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError

import pytest

from pedalflow.operators.period import NoTripsError, Period
from pedalflow.plans import build, catalog, corrections, incremental, load, refresh, run
from pedalflow.plans.models import LAYERS, MARTS, Models
from pedalflow.queries import gold, ingest, insights
from pedalflow.sources.scratch import materialize
from pedalflow.sources.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    list_data_files,
    get_sorted_rows,
    trip,
    make_trip_on,
    write_csv,
    write_inputs,
)

NO_RETRIES = run.Retries(times=0)
JANUARY_5 = Period(date(2022, 1, 5), date(2022, 1, 5))


def assert_models_equal(warehouse, expected: Models):
    actual = Models(warehouse.spark, warehouse.root)
    for name in (*LAYERS["staging"], *MARTS):
        assert actual.is_built(name)
        assert_tables_equal(actual[name], expected[name])


def build_models_from_raw_tables(warehouse) -> Models:
    return Models(warehouse.spark, warehouse.root, Warehouse(warehouse.spark))


def test_new_month_extends_weather_holidays_and_marts(warehouse, csv_folders, services):
    def run_and_read_daily_mart():
        assert run.run_all(warehouse, csv_folders.trips, services, NO_RETRIES).passed
        return get_sorted_rows(
            warehouse.read("fct_daily_demand"),
            "trip_date",
            "rides",
            "avg_temp_c",
            "is_holiday",
        )

    assert run_and_read_daily_mart() == [(date(2022, 1, 5), 2, 5.0, False)]
    assert get_sorted_rows(load.raw_row_counts(warehouse)) == [
        ("holidays", 0),
        ("trips", 2),
        ("weather", 1),
    ]

    write_csv(
        Path(csv_folders.trips) / "february.csv",
        [make_trip_on("new", "2022-02-21"), trip("a", "2022-01-05", None)],
    )
    assert run_and_read_daily_mart() == [
        (date(2022, 1, 5), 1, 5.0, False),
        (date(2022, 2, 21), 1, 21.0, True),
    ]
    assert get_sorted_rows(load.raw_row_counts(warehouse)) == [
        ("holidays", 1),
        ("trips", 4),
        ("weather", 2),
    ]


def test_incremental_runs_match_full_build_after_failure_and_reload(
    warehouse, csv_folders, services, tmp_path, monkeypatch
):
    def run_incrementally(trips_dir):
        run.run_all(
            Warehouse(warehouse.spark, warehouse.root),
            trips_dir,
            services,
            NO_RETRIES,
            incremental=True,
        )

    def fail(*_):
        raise InterruptedError

    write_csv(
        Path(csv_folders.trips) / "march.csv", [make_trip_on("untouched", "2022-03-01")]
    )
    run_incrementally(csv_folders.trips)
    march_files = list_data_files(warehouse.table("stg_trips"))["day=2022-03-01"]

    write_csv(
        Path(csv_folders.trips) / "late.csv",
        [make_trip_on("a", "2022-01-01", member_casual="casual")],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "_add_up", fail)
        run_incrementally(csv_folders.trips)
    write_csv(
        Path(csv_folders.trips) / "later.csv",
        [trip("b", "2022-01-02", None), make_trip_on("c", "2022-02-21")],
    )
    run_incrementally(csv_folders.trips)
    assert_models_equal(warehouse, build_models_from_raw_tables(warehouse))
    assert (
        list_data_files(warehouse.table("stg_trips"))["day=2022-03-01"] == march_files
    )

    write_csv(tmp_path / "other" / "only.csv", [make_trip_on("a", "2022-02-21")])
    load.reload_trips(warehouse, str(tmp_path / "other"))
    run_incrementally(str(tmp_path / "other"))
    assert_models_equal(warehouse, build_models_from_raw_tables(warehouse))


def test_late_ride_after_full_build_rewrites_only_its_old_and_new_partitions(
    warehouse, csv_folders, services
):
    write_csv(
        Path(csv_folders.trips) / "more.csv",
        [make_trip_on("c", "2022-01-06"), make_trip_on("d", "2022-02-21")],
    )
    run.run_all(warehouse, csv_folders.trips, services, NO_RETRIES)
    files_before = list_data_files(warehouse.table("stg_trips"))
    write_csv(Path(csv_folders.trips) / "late.csv", [make_trip_on("a", "2022-01-04")])
    run.run_all(warehouse, csv_folders.trips, services, NO_RETRIES, incremental=True)
    files_after = list_data_files(warehouse.table("stg_trips"))
    assert {
        day for day in files_after if files_after[day] != files_before.get(day)
    } == {"day=2022-01-04", "day=2022-01-05"}
    assert_models_equal(warehouse, build_models_from_raw_tables(warehouse))


def test_incremental_jobs_sharing_warehouse_each_match_full_build(
    warehouse, csv_folders, services
):
    for batch_id in range(2):
        write_csv(
            Path(csv_folders.trips) / f"{batch_id}.csv",
            [make_trip_on("a", f"2022-01-0{4 - batch_id}"), trip("c")],
        )
        run.run_all(
            warehouse, csv_folders.trips, services, NO_RETRIES, incremental=True
        )
        assert_models_equal(warehouse, build_models_from_raw_tables(warehouse))
        batch_df = warehouse.trip_loads.read(range(batch_id + 1, batch_id + 2))
        for split_index, predicate in enumerate(("ride_id = 'a'", "ride_id != 'a'")):
            incremental.merge_clean_trips(
                warehouse, batch_df.where(predicate), 2 * batch_id + split_index
            )
        incremental.update_daily_counts(warehouse, batch_df, batch_id)
        assert_tables_equal(
            warehouse.read("stg_trips"),
            build_models_from_raw_tables(warehouse)["stg_trips"],
        )
        assert get_sorted_rows(warehouse.read("daily_ride_counts"), "rides") == [
            (1,),
            (2,),
        ]


@pytest.mark.parametrize(
    ("backfill", "layers"), [(False, ["marts"]), (True, ["intermediate", "marts"])]
)
def test_marts_are_not_built_from_stale_models(
    warehouse, csv_folders, backfill, layers
):
    run.rebuild_from_files(warehouse, csv_folders, NO_RETRIES)
    write_csv(Path(csv_folders.trips) / "late.csv", [trip("c"), trip("d")])
    load.load_new_trips(warehouse, csv_folders.trips)
    models = Models.of(warehouse)
    assert (
        models["int_trips_enriched"].count(),
        get_sorted_rows(models["fct_daily_demand"], "rides"),
    ) == (4, [(2,)])
    assert get_sorted_rows(
        gold.daily_demand(warehouse.spark, warehouse.root), "rides"
    ) == [(4,)]
    if backfill:
        corrections.backfill_month(models, date(2022, 1, 1))
    build.build_models(models, layers)
    assert_models_equal(warehouse, build_models_from_raw_tables(warehouse))


def test_rides_from_withdrawn_load_fall_back_to_remaining_duplicates(
    warehouse, csv_folders
):
    faulty_rows = [
        make_trip_on("a", "2022-01-04"),
        trip("b", "2022-01-01", None),
        *[make_trip_on(None, "2022-01-09")] * 2,
    ]
    write_csv(Path(csv_folders.trips) / "faulty.csv", faulty_rows)
    run.rebuild_from_files(warehouse, csv_folders, NO_RETRIES)
    faulty_load_df = materialize(
        warehouse.trip_loads.read().where("source_file = 'faulty.csv'")
    )
    for _ in range(2):
        corrections.withdraw_loads(warehouse, faulty_load_df)
        assert get_sorted_rows(
            warehouse.read("fct_daily_demand"), "trip_date", "rides"
        ) == [(date(2022, 1, 5), 2)]
        assert warehouse.log(corrections.WITHDRAWN_TABLE).read().count() == len(
            faulty_rows
        )
    assert load.load_new_trips(warehouse, csv_folders.trips).files == 0
    assert_models_equal(warehouse, build_models_from_raw_tables(warehouse))


def test_new_session_reads_last_published_marts_from_catalog(
    spark, warehouse, csv_folders
):
    def read_rides_from_catalog():
        return get_sorted_rows(
            spark.newSession().table("dashboards.fct_rider_summary"), "total_rides"
        )

    run.rebuild_from_files(warehouse, csv_folders, NO_RETRIES)
    catalog.publish_marts(warehouse, "dashboards")
    write_csv(Path(csv_folders.trips) / "more.csv", [trip("c")])
    run.rebuild_from_files(warehouse, csv_folders, NO_RETRIES)
    assert read_rides_from_catalog() == [(2,)]
    catalog.publish_marts(warehouse, "dashboards")
    assert read_rides_from_catalog() == [(3,)]


def test_failed_quality_checks_are_reported_without_blocking_marts(
    warehouse, csv_folders
):
    write_csv(
        Path(csv_folders.trips) / "old labels.csv",
        [trip("c", member_casual="Subscriber")],
    )
    report = run.rebuild_from_files(warehouse, csv_folders, NO_RETRIES)
    assert {check.model for check in report.failed} == {
        "stg_trips",
        "fct_daily_demand",
        "fct_daypart_demand",
    }
    summary = {
        row.table_name: tuple(row)[2:]
        for row in run.run_summary(warehouse, report).collect()
    }
    assert (len(summary), summary["trips"], summary["fct_daypart_demand"]) == (
        11,
        (3, None, 0, 0),
        (2, 3, 3, 1),
    )
    assert_tables_equal(warehouse.read("test_results"), report.results)


def test_refresh_fails_without_writing_when_no_start_time_is_parseable(
    spark, warehouse, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "inputs", raw_trips=[trip("a", started_at="soon")]
    )
    warehouse.publish("raw_weather", spark.range(1))
    with pytest.raises(NoTripsError):
        ingest.refreshed_weather(spark, input_dir, warehouse.root)
    assert warehouse.read("raw_weather").count() == 1
    for query in (ingest.trip_date_range, ingest.request_plan):
        with pytest.raises(Exception, match="trips must be loaded first"):
            query(spark, input_dir).collect()


@pytest.mark.parametrize(
    ("error", "failures", "attempts"),
    [(OSError, 3, 4), (OSError, 9, 4), (NoTripsError, 9, 1)],
)
def test_step_is_retried_three_times_unless_error_is_non_retryable(
    error, failures, attempts
):
    calls = []

    def flaky_step():
        calls.append(None)
        if len(calls) <= failures:
            raise error
        return "done"

    if failures < attempts:
        assert run.Retries(delay_seconds=0).run(flaky_step) == "done"
    else:
        with pytest.raises(error):
            run.Retries(delay_seconds=0).run(flaky_step)
    assert len(calls) == attempts


def test_connection_failure_is_logged_and_raised(warehouse, services):
    with pytest.raises(ConnectionError, match="1 service calls failed"):
        refresh.fetch_responses(
            warehouse,
            refresh.Services("file:///nowhere", services.holiday_url),
            JANUARY_5,
        )
    refresh.fetch_responses(warehouse, services, JANUARY_5)
    models = Models.of(warehouse)
    assert get_sorted_rows(
        models["weather_responses"], "response_id", "http_status"
    ) == [(10_000, None), (20_000, 200)]
    assert get_sorted_rows(
        models["holiday_responses"], "response_id", "request_year"
    ) == [(12_022, 2022), (22_022, 2022)]


def test_http_error_is_logged_with_status_and_body(warehouse, monkeypatch):
    # The endpoint and the HTTP error are fake; the response body echoes the request URL.
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", None, BytesIO(url.encode()))

    monkeypatch.setattr("pedalflow.sources.services.urlopen", raise_http_error)
    endpoints = refresh.Services(
        "https://weather.example/{start_date}?tz={time_zone}",
        "https://holidays.example",
    )
    with pytest.raises(ConnectionError, match="2 service calls failed"):
        refresh.fetch_responses(warehouse, endpoints, JANUARY_5)
    logged_responses = get_sorted_rows(
        Models.of(warehouse)["weather_responses"], "http_status", "payload"
    )
    assert logged_responses == [
        (429, "https://weather.example/2022-01-05?tz=America%2FChicago")
    ]


def test_layers_build_separately_and_register_as_views(spark, warehouse, awkward):
    build.build_models(Models(spark, awkward, warehouse), ["staging"])
    assert not warehouse.holds("fct_daily_demand")
    build.build_models(Models.of(warehouse), ["marts", "intermediate"])
    assert_models_equal(warehouse, Models(spark, awkward))

    build.register_views(Models.of(warehouse))
    assert_tables_equal(
        spark.table("int_trips_enriched"), Models(spark, awkward)["int_trips_enriched"]
    )
    with pytest.raises(ValueError, match="Unknown layers"):
        build.build_models(Models.of(warehouse), ["gold"])


def test_queries_on_built_warehouse_do_not_require_raw_tables(
    spark, warehouse, awkward
):
    gold.built_models(spark, awkward, warehouse.root)
    for query in (insights.holiday_lift, insights.rain_exposure, insights.unusual_days):
        assert_tables_equal(query(spark, warehouse.root), query(spark, awkward))

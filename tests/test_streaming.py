"""Tests for streaming jobs across restarts, where each restart first replays an uncommitted micro-batch."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from pedalflow.plans.models import Models
from pedalflow.schemas import INPUT_SCHEMAS
from pedalflow.sources.warehouse import Warehouse
from pedalflow.streaming import alerts, arrivals, corrected, departures, feed, settled
from tests.support import (
    make_arrow_table,
    make_weather_row,
    get_sorted_rows,
    trip,
    make_trip_on,
    write_csv,
    write_inputs,
)

FEBRUARY = {"loaded_at": datetime(2022, 2, 2)}
MARCH = {"loaded_at": datetime(2022, 3, 2)}


@pytest.fixture
def land(spark, warehouse, tmp_path, monkeypatch):
    """Return a helper that writes rows to the landing directory and runs a job twice.

    The first run fails after applying the batch but before committing it; the second runs to completion.
    """
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, apply_batch):
        def apply_and_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, apply_and_fail)

    def run_job(job):
        job(
            arrivals.raw_trip_stream(spark, str(landing_dir)),
            Warehouse(spark, warehouse.root),
        ).awaitTermination()

    def land_and_run(job, *rows):
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS["raw_trips"]),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            run_job(job)
        run_job(job)

    return land_and_run


def test_counts_are_retracted_when_duplicate_changes_date_or_invalidates_ride(
    warehouse, land
):
    land(
        corrected.keep_daily_counts,
        trip("moves"),
        trip("stays"),
        make_trip_on("goes", "2022-01-06"),
    )
    land(
        corrected.keep_daily_counts,
        make_trip_on("moves", "2022-01-01"),
        trip("goes", ended_at=None),
        trip("stays"),
    )
    assert get_sorted_rows(warehouse.read("daily_ride_counts")) == [
        (date(2022, 1, 1), "member", True, 1),
        (date(2022, 1, 5), "member", False, 1),
    ]


def test_feed_publishes_first_valid_record_per_ride_exactly_once(
    spark, warehouse, land, tmp_path
):
    lookup_models = Models(
        spark,
        write_inputs(
            tmp_path / "inputs", raw_weather=[make_weather_row("2022-01-05T08:00")]
        ),
    )

    def publish(stream_df, target_warehouse):
        return feed.publish_enriched_trips(stream_df, target_warehouse, lookup_models)

    land(
        publish,
        trip("a"),
        trip("b", ended_at=None),
        trip(None),
        make_trip_on("a", "2022-01-01", **MARCH),
    )
    land(
        publish,
        make_trip_on("a", "2021-12-01", **MARCH),
        make_trip_on("b", "2022-01-09", **MARCH),
    )
    assert get_sorted_rows(
        warehouse.log(feed.FEED_TABLE).read(),
        "ride_id",
        "trip_date",
        "temp_c",
        "batch_id",
    ) == [
        ("a", date(2022, 1, 5), 10.0, 0),
        ("b", date(2022, 1, 9), None, 1),
    ]


def test_departures_count_distinct_rides_until_hourly_window_closes(warehouse, land):
    cutoff = datetime(2022, 2, 19, 8)
    after_cutoff = datetime(2022, 2, 19, 8, 0, 1)
    land(
        departures.count_departures,
        trip("a"),
        trip("a"),
        make_trip_on("dated far ahead", "2030-01-01"),
    )
    land(
        departures.count_departures,
        trip("a", member_casual="casual", loaded_at=cutoff),
        trip("just in time", loaded_at=cutoff),
        trip("late", loaded_at=after_cutoff),
    )
    assert get_sorted_rows(warehouse.read(departures.COUNTS_TABLE)) == [
        ("s1", datetime(2022, 1, 5, 8), 2, 1),
        ("s1", datetime(2030, 1, 1, 8), 1, 0),
    ]
    assert get_sorted_rows(
        warehouse.log(departures.LATE_ROWS_TABLE).read(), "ride_id"
    ) == [("late",)]


def test_departures_batch_reads_only_its_own_date_partitions(warehouse, land):
    land(departures.count_departures, trip("a"), make_trip_on("b", "2022-01-20"))
    for file in Path(warehouse.table(departures.DEPARTURES_TABLE).location).glob(
        "day=2022-01-05/*.parquet"
    ):
        file.write_text(
            "damage made up for the test, which any read of this date would meet"
        )
    land(departures.count_departures, make_trip_on("c", "2022-01-20"))
    assert get_sorted_rows(warehouse.read(departures.COUNTS_TABLE), "rides") == [
        (1,),
        (2,),
    ]


def test_every_valid_row_is_counted_in_finalized_or_open_window_or_excluded(
    warehouse, land
):
    january_hour = datetime(2022, 1, 5, 8)
    february_hour = datetime(2022, 2, 19, 9)
    future_hour = datetime(2030, 1, 1, 8)
    land(
        settled.publish_settled_hours,
        trip("a"),
        make_trip_on("dated far ahead", "2030-01-01"),
        trip(None),
    )
    assert warehouse.log(settled.SETTLED_TABLE).read().isEmpty()
    second_batch = [
        trip("a"),
        trip("b"),
        trip("slow but in time", **MARCH),
        make_trip_on("closes", "2022-02-19", 9, **MARCH),
    ]
    land(settled.publish_settled_hours, *second_batch)
    land(settled.publish_settled_hours, trip("too late", **MARCH))
    assert get_sorted_rows(
        settled.current_hourly_rides(warehouse), "trip_hour", "rides", "settled"
    ) == [
        (january_hour, 3, True),
        (february_hour, 1, False),
        (future_hour, 1, False),
    ]
    excluded_rows = get_sorted_rows(
        warehouse.log(settled.EXCLUDED_TABLE).read(), "ride_id", "reason"
    )
    assert excluded_rows == [("too late", "hour_settled"), (None, "no_ride_id")]


def test_backfilled_historical_files_are_fully_counted(warehouse, tmp_path):
    write_csv(
        tmp_path / "trips" / "old.csv",
        [trip("a"), trip("b"), make_trip_on("c", "2022-06-01")],
    )
    stream_df = arrivals.trip_file_stream(
        str(tmp_path / "trips"), warehouse.log("relay")
    )
    settled.publish_settled_hours(stream_df, warehouse).awaitTermination()
    assert get_sorted_rows(
        settled.current_hourly_rides(warehouse), "rides", "settled"
    ) == [(1, False), (2, True)]


def test_load_spanning_batches_has_one_result_and_at_most_one_alert(warehouse, land):
    land(
        alerts.watch_loads,
        trip("a", ended_at=None),
        trip("b", member_casual="Subscriber", **MARCH),
    )
    assert warehouse.read(alerts.ALERTS_TABLE).count() == 2
    land(alerts.watch_loads, *[trip(None, **FEBRUARY)] * 9)
    assert get_sorted_rows(warehouse.read(alerts.CHECKS_TABLE).drop("source_file")) == [
        (FEBRUARY["loaded_at"], 10, 9, 1, 0, 0, False),
        (MARCH["loaded_at"], 1, 0, 0, 1, 0, True),
    ]
    assert get_sorted_rows(warehouse.read(alerts.ALERTS_TABLE), "loaded_at") == [
        (MARCH["loaded_at"],)
    ]


def test_batch_preserves_results_of_other_loads_without_repeating_warnings(
    warehouse, land, caplog
):
    land(
        alerts.watch_loads,
        trip("a", ended_at=None, **FEBRUARY),
        trip("b", ended_at=None, **MARCH),
    )
    february_files = {
        file
        for file in warehouse.read(alerts.CHECKS_TABLE).inputFiles()
        if "month=2022-02" in file
    }
    assert february_files and "2 loads have too many broken rows" in caplog.text
    caplog.clear()
    land(alerts.watch_loads, trip("c", source_file="other.csv", **MARCH))
    assert (
        february_files < set(warehouse.read(alerts.CHECKS_TABLE).inputFiles())
        and "broken rows" not in caplog.text
    )
    assert (
        warehouse.read(alerts.CHECKS_TABLE).count(),
        warehouse.read(alerts.ALERTS_TABLE).count(),
    ) == (3, 2)


def test_rejects_warehouse_table_as_streaming_source(spark, warehouse):
    warehouse.publish("t", spark.range(1))
    with pytest.raises(ValueError, match="not current"):
        arrivals.raw_trip_stream(spark, warehouse.table("t").editions.path)


def test_running_query_ingests_new_csv_files(warehouse, tmp_path):
    landing_dir = tmp_path / "trips"
    write_csv(landing_dir / "first.csv", [trip("a"), trip("b"), "too,short"])
    stream_df = arrivals.trip_file_stream(str(landing_dir), warehouse.log("relay"))
    query = corrected.keep_clean_trips(stream_df, warehouse, "100 milliseconds")
    try:
        query.processAllAvailable()
        write_csv(
            tmp_path / "second.csv",
            [trip("a", "2022-01-01", None), make_trip_on("b", "2021-12-31")],
        )
        (tmp_path / "second.csv").rename(landing_dir / "second.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_sorted_rows(warehouse.read("stg_trips"), "ride_id", "trip_date") == [
        ("b", date(2021, 12, 31))
    ]

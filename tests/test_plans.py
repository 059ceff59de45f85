"""Test physical plan properties that matter on a cluster but are not visible in results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame

from pedalflow.cli import QUERIES
from pedalflow.plans.models import MARTS, Models
from pedalflow.queries import estimates, ingest, staging
from pedalflow.sources.ride_index import RideIndex
from pedalflow.sources.tables import small_table
from tests.support import (
    assert_tables_equal,
    query_expected_rows,
    get_sorted_rows,
    settings,
)


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", ["stg_trips", "int_trips_enriched", *MARTS])
def test_model_scans_and_shuffles_trips_once_without_python_udfs(
    spark, city, explain, name
):
    plan = explain(Models(spark, city)[name])
    assert plan.count("FileScan parquet [ride_id") == 1
    assert plan.count("Exchange hashpartitioning(ride_id") == 1
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_movements_scan_prunes_coordinate_and_rider_type_columns(spark, city, explain):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", explain(Models(spark, city).movements(), "formatted")
    )
    assert "end_station_id" in read_schema and not re.search(
        "_lat|_lng|member_casual", read_schema
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, city, explain):
    _, pre_shuffle_plan = explain(staging.clean_trips(spark, city)).split(
        "Exchange hashpartitioning(ride_id"
    )
    assert "partial_min" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (ingest.trip_date_range, "started_at:string"),
        (estimates.distinct_rides, "ride_id:string,source_file:string"),
    ],
)
def test_audit_queries_prune_unused_columns(spark, city, explain, query, columns):
    assert set(re.findall("ReadSchema: struct<(.*)>", explain(query(spark, city)))) == {
        columns
    }


@pytest.mark.parametrize(
    "name",
    [
        "enriched_trips",
        "trips_with_latest_weather",
        "nearest_stations",
        "cleaning_outcomes",
    ],
)
def test_joins_are_correct_with_auto_broadcast_disabled(spark, awkward, explain, name):
    with settings(spark, {"autoBroadcastJoinThreshold": "-1"}):
        actual_df = QUERIES[name](spark, awkward)
        assert not re.search("Broadcast|Cartesian", explain(actual_df))
        assert_tables_equal(actual_df, query_expected_rows(awkward, name))


def test_ride_index_lookup_avoids_shuffling_history_and_scans_few_segments(
    spark, warehouse, explain
):
    def make_rides_df(*ids):
        return small_table(spark, [(ride_id,) for ride_id in ids], "ride_id string")

    index = RideIndex(warehouse, "job")
    for batch_id, ride_id in enumerate([*"abcde", None]):
        index.add(str(batch_id), make_rides_df(ride_id))
    with settings(spark, {"autoBroadcastJoinThreshold": "-1"}):
        matched_df = index.lookup(make_rides_df("a", "e", "e", "new", None))
        history_subplans = re.findall(
            r"ShuffledHashJoin.*?Bucketed: true", explain(matched_df), re.DOTALL
        )
        assert len(history_subplans) == 2 and not re.search(
            "Exchange|Sort", "".join(history_subplans)
        )
        assert get_sorted_rows(matched_df) == [("a",), ("e",), (None,)]


@pytest.mark.parametrize(
    "name",
    ["typed_trips", "clean_trips_in_period", "enriched_trips", "clock_change_rides"],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, city, explain, name):
    with settings(spark, {"adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(QUERIES[name](spark, city), "codegen")
        )
    assert max(map(int, method_sizes)) < 8000

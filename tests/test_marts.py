"""Test weather, holidays and the marts on datasets small enough to verify by hand."""

from datetime import date, datetime
from random import Random
from statistics import median

from pedalflow.operators import conditions, marts
from pedalflow.operators.ranks import exact_median
from pedalflow.plans.models import Models
from pedalflow.queries import gold, insights, staging
from pedalflow.sources.tables import small_table
from tests.support import (
    frame,
    make_weather_row,
    get_sorted_rows,
    trip,
    make_trip_on,
    write_inputs,
)


def test_weather_deduplication_keeps_latest_row_and_treats_null_ingestion_time_as_latest(
    spark,
):
    rows = [
        make_weather_row("2022-01-05T08:00", temp="1"),
        make_weather_row(
            "2022-01-05 08:00:00", temp=None, ingested_at=datetime(2022, 3, 1)
        ),
        make_weather_row(
            "2022-01-05T09:00", temp="1", ingested_at=datetime(2030, 1, 1)
        ),
        make_weather_row("2022-01-05T09:00", temp="2", ingested_at=None),
        make_weather_row("2022-01-05T09:30", temp=None),
        make_weather_row("2022-01-05T09:30", temp="3"),
        make_weather_row("later", temp="4"),
    ]
    assert get_sorted_rows(
        conditions.clean_weather(frame(spark, "raw_weather", rows)),
        "weather_hour",
        "temp_c",
    ) == [
        (datetime(2022, 1, 5, 8), None),
        (datetime(2022, 1, 5, 9), 2.0),
        (datetime(2022, 1, 5, 9, 30), 3.0),
    ]


def test_holiday_deduplication_keeps_min_name_and_allows_null_names(spark):
    pairs = [
        ("2022-01-01", "a"),
        ("2022-01-01", " Z"),
        ("2022-01-01", None),
        ("2022-01-02", None),
        ("2022-02-30", "x"),
    ]
    raw_df = frame(
        spark,
        "raw_holidays",
        [{"holiday_date": day, "holiday_name": name} for day, name in pairs],
    )
    assert get_sorted_rows(conditions.clean_holidays(raw_df)) == [
        (date(2022, 1, 1), "Z"),
        (date(2022, 1, 2), None),
    ]


def test_daily_weather_aggregates_distinct_trip_hours_across_rider_types(
    spark, tmp_path
):
    trips = [
        *(make_trip_on(ride_id, "2022-01-05", 8) for ride_id in "abc"),
        make_trip_on("d", "2022-01-05", 8, member_casual=None),
        make_trip_on("e", "2022-01-05", 9, member_casual="casual"),
        make_trip_on("f", "2022-01-06"),
    ]
    weather = [
        make_weather_row(f"2022-01-05T{hour}:00", temp, "1")
        for hour, temp in (("08", "10"), ("09", "20"), ("10", "90"))
    ]
    mart_df = gold.daily_demand(
        spark, write_inputs(tmp_path, raw_trips=trips, raw_weather=weather)
    )
    columns = (
        "trip_date",
        "member_casual",
        "rides",
        "avg_temp_c",
        "total_precip_mm",
        "temp_bucket",
        "precip_bucket",
    )
    assert get_sorted_rows(mart_df, *columns) == [
        (date(2022, 1, 5), "casual", 1, 15.0, 2.0, "mild", "light"),
        (date(2022, 1, 5), "member", 3, 15.0, 2.0, "mild", "light"),
        (date(2022, 1, 5), None, 1, 15.0, 2.0, "mild", "light"),
        (date(2022, 1, 6), "member", 1, None, None, "warm", "heavy"),
    ]


def test_summary_rounds_half_up(spark, tmp_path):
    trips = [
        trip("a", ended_at="2022-01-05 08:10:00"),
        trip("b", ended_at="2022-01-05 08:10:06"),
    ]
    summary_df = Models(spark, write_inputs(tmp_path, raw_trips=trips))[
        "fct_rider_summary"
    ]
    assert get_sorted_rows(summary_df) == [("member", 2, 10.1, 10.1, 0.0)]


def test_previous_rides_join_is_null_safe_on_rider_type(spark):
    day = date(2022, 1, 5)
    schema = "trip_date date, member_casual string, rides bigint"
    current_df = small_table(spark, [(day, None, 3), (day, "member", 4)], schema)
    previous_df = small_table(spark, [(day, None, 1), (day, "casual", 2)], schema)
    assert get_sorted_rows(marts.with_previous_rides(current_df, previous_df)) == [
        (day, "member", 4, None),
        (day, None, 3, 1),
    ]


def test_stored_hourly_pattern_is_sorted(spark, city):
    keys = [
        (
            row.hour_of_day,
            row.member_casual is None,
            row.member_casual or "",
            row.is_weekend,
        )
        for row in gold.hourly_pattern(spark, city).collect()
    ]
    assert keys == sorted(keys)


def test_weather_asof_join_has_inclusive_three_hour_lookback(spark, tmp_path):
    start_times = {
        "before": "07:29:59",
        "same hour": "07:30:00",
        "at the limit": "10:30:00",
        "past it": "10:30:00.001",
    }
    trips = [
        trip(ride_id, f"2022-01-05 {time}", "2022-01-05 12:00:00")
        for ride_id, time in start_times.items()
    ]
    weather = [
        make_weather_row("2022-01-05T07:30"),
        make_weather_row("2022-01-05T10:00", precip=None),
    ]
    actual_df = staging.trips_with_latest_weather(
        spark, write_inputs(tmp_path, raw_trips=trips, raw_weather=weather)
    )
    assert get_sorted_rows(actual_df, "ride_id", "temp_c", "bridged") == [
        ("at the limit", 10.0, True),
        ("before", None, False),
        ("past it", None, False),
        ("same hour", 10.0, False),
    ]


def test_peak_concurrency_counts_trips_spanning_midnight_with_exclusive_end_times(
    spark, tmp_path
):
    trips = [
        trip("all day", "2022-01-05 23:30:00", "2022-01-06 23:59:00"),
        trip("until midnight", "2022-01-05 23:00:00", "2022-01-06 00:00:00"),
        trip("from midnight", "2022-01-06 00:00:00", "2022-01-07 00:00:00"),
    ]
    assert get_sorted_rows(
        insights.peak_bikes_in_use(spark, write_inputs(tmp_path, raw_trips=trips))
    ) == [
        (date(2022, 1, 5), 2, datetime(2022, 1, 5, 23, 30), 0),
        (date(2022, 1, 6), 2, datetime(2022, 1, 6), 1),
    ]


def test_binned_median_is_exact_regardless_of_bin_boundaries(spark):
    rng = Random(5)
    histogram = [
        (key, rng.uniform(-3, 3), rng.randint(1, 4))
        for key in range(60)
        for _ in range(1 + key // 2)
    ]
    expected = [
        (
            key,
            median(
                value
                for row_key, value, n in histogram
                if row_key == key
                for _ in range(n)
            ),
        )
        for key in range(60)
    ]
    actual_df = exact_median(
        small_table(spark, histogram, "key int, value double, n bigint"),
        ["key"],
        bin_width=0.5,
    )
    assert get_sorted_rows(actual_df) == expected

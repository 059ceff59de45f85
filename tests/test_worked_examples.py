"""Test queries on small trip datasets against hand-calculated results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta

import pytest

from pedalflow.queries import audits, insights, network
from tests.support import make_weather_row, get_sorted_rows, trip, write_inputs

JANUARY = {day: date(2022, 1, day) for day in range(1, 32)}


def make_ride(start: str, seconds: int = 1200, **overrides) -> dict:
    """Build a trip row starting in 2022, where `start` is a timestamp without the year."""
    started_at = datetime.fromisoformat(f"2022-{start}")
    return trip(
        None, str(started_at), str(started_at + timedelta(seconds=seconds)), **overrides
    )


def make_morning_rides(counts_by_day: dict[str, int]) -> list[dict]:
    return [
        make_ride(f"{day} 08:00")
        for day, ride_count in counts_by_day.items()
        for _ in range(ride_count)
    ]


def make_holiday_row(day: str, name: str | None) -> dict:
    return {"holiday_date": f"2022-{day}", "holiday_name": name}


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its sorted rows.

    Missing ride IDs are generated, and floats are wrapped in `pytest.approx`.
    """

    def run_query(query, trips, **tables):
        trips_with_ids = [
            row | {"ride_id": row["ride_id"] or str(index)}
            for index, row in enumerate(trips)
        ]
        rows = get_sorted_rows(
            query(spark, write_inputs(tmp_path, raw_trips=trips_with_ids, **tables))
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_query


def test_rain_exposure(answer):
    weather = [
        make_weather_row(f"2022-{hour}", precip=mm)
        for hour, mm in (("01-31T22:00", "0"), ("01-31T23:00", "1"))
    ]
    spans_rain_hour = make_ride("01-31 22:50:00.900", 4800)
    ends_at_rain_start = make_ride("01-31 22:40")
    trips = [
        spans_rain_hour,
        ends_at_rain_start,
        make_ride("01-31 23:00", member_casual=None),
    ]
    assert answer(
        insights.rain_exposure,
        trips,
        raw_weather=[*weather, make_weather_row("2022-02-01T00:00", precip=None)],
    ) == [
        (JANUARY[1], "member", 2, 6000, 3600, 600, 1, 1),
        (JANUARY[1], None, 1, 1200, 1200, 0, 1, 0),
    ]


def test_matched_rain_effect(answer):
    precipitation = {3: "0", 4: "0", 5: "0.1", 6: None, 7: "9"}
    weather = [
        make_weather_row(f"2022-01-0{day}T08:00", precip=mm)
        for day, mm in precipitation.items()
    ]
    trips = make_morning_rides(
        {"01-03": 1, "01-04": 2, "01-05": 1, "01-06": 5, "01-07": 1}
    )
    assert answer(
        insights.matched_rain_effect,
        trips,
        raw_weather=weather,
        raw_holidays=[make_holiday_row("01-07", "Off")],
    ) == [
        ("casual", "morning", 1, 0, 0.0, None),
        ("member", "morning", 1, 1, 1.5, 2 / 3),
    ]


def test_holiday_lift(answer):
    holidays = [
        make_holiday_row("01-05", "B"),
        make_holiday_row("01-05", "A"),
        make_holiday_row("01-12", None),
        make_holiday_row("02-10", "Outside"),
    ]
    trips = make_morning_rides({"01-05": 3, "01-19": 2, "02-02": 1, "02-09": 4})
    assert answer(insights.holiday_lift, trips, raw_holidays=holidays) == [
        (JANUARY[5], "casual", "A", 0, 3, 0.0, None),
        (JANUARY[5], "member", "A", 3, 3, 1.0, 3.0),
        (JANUARY[12], "casual", None, 0, 4, 0.0, None),
        (JANUARY[12], "member", None, 0, 4, 1.75, 0.0),
    ]


def test_unusual_days(answer):
    trips = make_morning_rides(
        {"01-03": 4, "01-04": 4, "01-05": 6, "01-06": 2, "01-07": 4, "01-10": 5}
    )
    assert answer(
        insights.unusual_days, trips, raw_weather=[make_weather_row("2022-01-05T08:00")]
    ) == [
        (JANUARY[5], 6, 4.0, 1.5, "high", 10.0, 0.0),
        (JANUARY[6], 2, 4.0, 0.5, "low", None, None),
    ]


def test_rider_differentiators(answer):
    casual_trips = [
        make_ride(start, 600, member_casual="casual")
        for start in ("01-05 09:00", "01-08 09:00")
    ]
    trips = [
        *[make_ride("01-05 08:00", 599)] * 2,
        *casual_trips,
        make_ride("01-05 08:00", member_casual=None),
    ]
    assert answer(
        insights.rider_differentiators,
        trips,
        raw_weather=[make_weather_row("2022-01-05T08:00")],
    ) == [
        ("duration_band", 4, 2, 4.0, 1.0, 1),
        ("hour_of_day", 4, 2, 4.0, 1.0, 2),
        ("is_holiday", 4, 1, None, None, 4),
        ("is_weekend", 4, 2, 4 / 3, (1 / 3) ** 0.5, 3),
        ("is_wet", 2, 1, None, None, 5),
        ("temp_band", 2, 1, None, None, 6),
    ]


def test_duration_distribution(answer):
    at_outlier_threshold = [
        make_ride("01-05 08:00", seconds) for seconds in (100, 200, 200, 300, 450)
    ]
    above_outlier_threshold = [
        make_ride("01-05 08:00", seconds, rideable_type=None)
        for seconds in (100, 200, 200, 300, 451)
    ]
    assert answer(
        insights.duration_distribution, at_outlier_threshold + above_outlier_threshold
    ) == [
        ("member", "classic_bike", False, 5, 200.0, 200.0, 300.0, 420.0, 444.0, 450, 0),
        ("member", None, False, 5, 200.0, 200.0, 300.0, 420.8, 444.96, 451, 1),
    ]


def test_station_name_history(answer):
    names = [(3, "B"), (3, "A"), (4, None), (6, "A"), (7, "a"), (9, "A")]
    trips = [
        make_ride(f"01-0{day} 08:00", start_station_name=name, end_station_id=None)
        for day, name in names
    ]
    midnight_arrival = make_ride(
        "01-09 23:40", start_station_id=None, end_station_id="s1", end_station_name="Z"
    )
    assert answer(network.station_name_history, [*trips, midnight_arrival]) == [
        ("s1", 1, "A", JANUARY[3], JANUARY[7], False),
        ("s1", 2, "a", JANUARY[7], JANUARY[9], False),
        ("s1", 3, "A", JANUARY[9], JANUARY[10], False),
        ("s1", 4, "Z", JANUARY[10], None, True),
    ]


def test_rebalancing_need(answer):
    simultaneous_departure = make_ride(
        "01-05 08:20", start_station_id="s2", end_station_id="s1"
    )
    midnight_arrival = make_ride(
        "01-05 23:40", start_station_id=None, end_station_id="s1"
    )
    assert answer(
        network.rebalancing_need,
        [make_ride("01-05 08:00"), simultaneous_departure, midnight_arrival],
    ) == [
        ("s1", JANUARY[5], 1, 1, 0, 1, 0),
        ("s1", JANUARY[6], 0, 1, 1, 0, 1),
        ("s2", JANUARY[5], 1, 1, 0, 0, 0),
    ]


def test_top_routes(answer):
    trips = [
        make_ride("01-05 08:00", start_station_id="h", end_station_id=end)
        for end in [*"jihgfedcba", None, ""]
    ]
    trips += [
        make_ride("01-31 23:59:59", seconds, start_station_id="i", end_station_id="h")
        for seconds in (60, 120)
    ]
    trips += [make_ride("02-01 00:00"), make_ride("02-01 00:00", member_casual=None)]
    assert answer(network.top_routes, trips) == [
        (JANUARY[1], "member", 1, "i", "h", 2, 1.5, 1),
        *(
            (JANUARY[1], "member", rank, "h", end, 1, 20.0, 0)
            for rank, end in enumerate("abcdefg", start=2)
        ),
        (JANUARY[1], "member", 9, "h", "h", 1, 20.0, 1),
        (JANUARY[1], "member", 10, "h", "i", 1, 20.0, 2),
        (date(2022, 2, 1), "member", 1, "s1", "s2", 1, 20.0, 0),
    ]


def test_dockless_hotspots(answer):
    same_cell_corners = [("41.88", "-87.63"), ("41.881999", "-87.628001")]
    repeated_coords = [("41.882", "-87.630001"), ("41.89", "-87.63"), (None, "-87.63")]
    end_coords = [*same_cell_corners, *repeated_coords * 2, ("41.884", "-87.63")]
    trips = [
        make_ride("01-05 08:00", end_station_id=None, end_lat=lat, end_lng=lng)
        for lat, lng in end_coords
    ]
    assert answer(network.dockless_hotspots, [*trips, make_ride("01-05 08:00")]) == [
        (20940, -43815, 2, 20940, -43815, 2, 4),
        (20941, -43816, 2, 20940, -43815, 2, 4),
        (20945, -43815, 2, 20945, -43815, 1, 2),
    ]


def test_conflicting_copies(answer):
    trips = [
        trip("respelled"),
        trip("respelled", "2022-01-05T08:00", member_casual=" Member "),
    ]
    trips += [
        trip("null"),
        trip("null"),
        trip("null", None, end_lat=None, source_file="again.csv"),
    ]
    trips += [
        trip("midnight", "2022-01-04 23:59:59"),
        trip("midnight", "2022-01-05 00:00:00"),
    ]
    assert answer(audits.conflicting_copies, trips) == [
        ("midnight", 2, 2, 1, "started_at", True),
        ("null", 3, 2, 2, "end_lat,started_at", False),
    ]


def test_rolling_week(answer):
    trips = [
        *make_morning_rides({"01-01": 1, "01-07": 1, "01-08": 3}),
        make_ride("01-14 08:00", member_casual=None),
    ]
    actual = {
        (day.day, rider_type): tuple(metrics)
        for day, rider_type, *metrics in answer(insights.rolling_week, trips)
    }
    assert (len(actual), actual[14, "casual"]) == (28, (0, 0, None, 0.0, 0))
    assert [actual[day, "member"] for day in (6, 7, 8, 14)] == [
        (0, None, None, None, 1),
        (1, 2, None, 1.0, 2),
        (3, 4, None, 1.0, 5),
        (0, 3, 1.5, 1.0, 5),
    ]


def test_calendar_effect(answer):
    trips = [
        *make_morning_rides({"01-03": 1, "01-04": 3, "01-08": 2, "01-09": 1}),
        make_ride("01-09 08:00", member_casual=None),
    ]
    assert answer(
        insights.calendar_effect,
        trips,
        raw_holidays=[make_holiday_row("01-08", "On a Saturday")],
    ) == [
        ("member", "holiday", 1, 2, 2.0, 1.0),
        ("member", "weekend", 1, 1, 1.0, 0.5),
        ("member", "workday", 2, 4, 2.0, 1.0),
        (None, "weekend", 1, 1, 1.0, None),
    ]


def test_peak_hours_and_hourly_share(answer):
    friday_trips = [
        make_ride(f"01-07 {time}")
        for time in ("07:00", "08:59:59", "17:00", "17:30", "23:59:59")
    ]
    trips = [
        *friday_trips,
        *[make_ride("01-08 00:00")] * 3,
        make_ride("01-08 00:00", member_casual=None),
    ]
    assert answer(insights.peak_hours, trips) == [
        ("member", False, 1, 17, 2),
        ("member", False, 2, 7, 1),
        ("member", False, 3, 8, 1),
        ("member", True, 1, 0, 3),
        (None, True, 1, 0, 1),
    ]
    assert answer(insights.hourly_share, trips)[:3] == [
        (0, "member", True, 3, 1.0, 3 / 8),
        (0, None, True, 1, 1.0, 1.0),
        (7, "member", False, 1, 1 / 5, 1 / 8),
    ]


def test_duration_skew(answer):
    member_trips = [
        make_ride("01-05 08:00", 60 * minutes) for minutes in (1, 1, 2, 4, 12)
    ]
    unknown_rider_trips = [
        make_ride("01-05 08:00", 60 * minutes, member_casual=None)
        for minutes in (1, 4, 4)
    ]
    assert answer(insights.duration_skew, member_trips + unknown_rider_trips) == [
        ("member", 5, 4.0, 2.0, 2.0, 20.0),
        (None, 3, 3.0, 4.0, -1.0, 200 / 3),
    ]


def test_station_directory(answer):
    missing_end_location = {"end_station_name": "", "end_lat": None}
    departures = [
        ("08:00", "B", "41.9"),
        ("09:00", "A", "42.1"),
        ("10:00", None, "42.100001"),
    ]
    trips = [
        make_ride(
            f"01-05 {time}",
            start_station_name=name,
            start_lat=lat,
            **missing_end_location,
        )
        for time, name, lat in departures
    ]
    assert answer(network.station_directory, trips) == [
        (
            "s1",
            "A",
            42.0,
            -87.63,
            3,
            0,
            datetime(2022, 1, 5, 8),
            datetime(2022, 1, 5, 10),
        ),
        (
            "s2",
            None,
            None,
            None,
            0,
            3,
            datetime(2022, 1, 5, 8, 20),
            datetime(2022, 1, 5, 10, 20),
        ),
    ]


def test_weather_coverage(answer):
    weather = [
        make_weather_row("2022-01-05T08:00", None, None),
        make_weather_row("2022-01-05T09:30"),
    ]
    trips = [
        make_ride(start)
        for start in ("01-05 08:59:59", "01-05 09:00", "01-05 09:30", "01-06 00:00")
    ]
    assert answer(audits.weather_coverage, trips, raw_weather=weather) == [
        (datetime(2022, 1, 5, 9), 2, 0.5, False),
        (datetime(2022, 1, 6), 1, 0.25, True),
    ]


def test_double_loads(answer):
    ride_ids_by_file = {"once.csv": "aaA", "twice.csv": "aabbccc"}
    trips = [
        trip(ride_id, source_file=name)
        for name, ids in ride_ids_by_file.items()
        for ride_id in ids
    ]
    assert answer(audits.double_loads, trips) == [
        ("once.csv", 1, 1, False),
        ("once.csv", 2, 1, False),
        ("twice.csv", 2, 2, True),
        ("twice.csv", 3, 1, True),
    ]


def test_late_arrivals(answer):
    loaded_in_february = [
        make_ride(start, loaded_at=datetime(2022, 2, 1))
        for start in ("01-31 23:59", *["01-05 08:00"] * 2)
    ]
    trips = [
        *loaded_in_february,
        make_ride("01-05 08:00", loaded_at=datetime(2021, 12, 31, 23)),
        trip("unreadable", None),
    ]
    assert answer(audits.late_arrivals, trips) == [
        (JANUARY[1], date(2021, 12, 1), 1, -5, 0.25),
        (JANUARY[1], date(2022, 2, 1), 3, 27, 1.0),
    ]

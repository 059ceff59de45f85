"""Small input tables covering edge cases: ties, nulls, hot keys and inconsistent formatting.

All data is synthetic, including the deliberately corrupted values and payloads.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from pedalflow.schemas import TRIP_FIELDS, WEATHER_METRICS
from tests.support import write_inputs

# Non-contiguous date ranges spanning a year boundary, a month boundary and the spring DST transition.
DATES = [
    start + timedelta(days)
    for start, length in (
        (datetime(2021, 12, 24), 16),
        (datetime(2022, 1, 30), 4),
        (datetime(2022, 3, 11), 4),
    )
    for days in range(length)
]
LOAD_TIMES = [
    datetime(2022, month, day)
    for month, day in ((1, 9), (2, 1), (2, 14), (4, 27), (5, 1), (6, 1), (9, 3))
]

ODD_TIMES = (
    None,
    "",
    "soon",
    "2022",
    "12:30",
    "2022-02-30 08:00:00",
    "2022-01-05 24:00:00",
    "2022-01-05 08:00:00Z",
)
ODD_NUMBERS = (
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "41,9",
    "41.9d",
    " 41.9 ",
    "+4.19e1",
    "0",
    "-0.0",
    "42.1",
    "-88.",
)
ODD_NAMES = (
    None,
    "",
    "  ",
    "Hub",
    " HUB ",
    'The "Steps", East',
    "Café Øst",
    "CAFÉ ØST",
    "\U0001f6b2",
    "～",
)
SECONDS = (
    -5,
    0,
    1,
    30,
    59,
    60,
    603,
    600,
    1800,
    3600,
    7200,
    86_400,
    86_460,
    89_999,
    90_000,
)


def _random_time_string(rng: Random, time: datetime) -> str | None:
    standard = time.isoformat(" ")
    variants = (
        time.isoformat(),
        f" {standard} ",
        standard[:16],
        standard[:10],
        f"{standard}.5",
        f"{standard}.9999999",
    )
    return rng.choice(rng.choices(((standard,), variants, ODD_TIMES), (75, 21, 4))[0])


def _random_trip_endpoint(rng: Random, prefix: str) -> dict:
    station = rng.choice((0, rng.randrange(24), rng.randrange(24)))

    def maybe_corrupt(edge_values: tuple, value: str) -> str | None:
        return rng.choice(edge_values) if rng.random() < 0.12 else value

    name = (
        rng.choice(ODD_NAMES)
        if station % 8 == 1
        else f"Dock {station - rng.randrange(2) * (station % 4 > 1)}"
    )
    jitter = rng.choice((0, 0, rng.uniform(-0.003, 0.003)))
    return {
        f"{prefix}_station_id": maybe_corrupt(
            (None, None, "", f"S{station}"), f"s{station}"
        ),
        f"{prefix}_station_name": maybe_corrupt((None, None, ""), name),
        f"{prefix}_lat": maybe_corrupt(
            ODD_NUMBERS, f"{41.7 + station // 4 * 0.06 + jitter:.5f}"
        ),
        f"{prefix}_lng": maybe_corrupt(
            ODD_NUMBERS, f"{-87.7 + station % 3 * 0.002 - jitter:.5f}"
        ),
    }


def raw_trips(rng: Random, n_rides: int = 1200) -> list[dict]:
    """Generate trips with duplicates that differ in a few fields and one hot ride ID on a third of all rows."""

    def make_ride(ride_id: str | None) -> dict:
        start = rng.choice(DATES) + timedelta(
            hours=rng.randrange(24), seconds=rng.choice((0, 1800, 3540, 77))
        )
        seconds = rng.choice((rng.choice(SECONDS), rng.randrange(4000)))
        return {
            "ride_id": ride_id,
            "rideable_type": rng.choice(
                ("classic_bike", "classic_bike", "electric_bike", "Docked ", "", None)
            ),
            "started_at": _random_time_string(rng, start),
            "ended_at": _random_time_string(rng, start + timedelta(seconds=seconds)),
            **_random_trip_endpoint(rng, "start"),
            **_random_trip_endpoint(rng, "end"),
            "member_casual": rng.choice(
                ("member", "casual") * 6 + (" Member", "CASUAL", "member\t", "", None)
            ),
        }

    rows = [
        make_ride(ride_id)
        for ride_id in (None, None, "", " ", "R1", *(f"r{i}" for i in range(n_rides)))
    ]
    for original in rng.choices(rows[: n_rides // 4], k=n_rides // 2):
        variant = make_ride(original["ride_id"])
        rows.append(
            original
            | {
                field: variant[field]
                for field in rng.sample(TRIP_FIELDS, rng.randrange(5))
            }
        )
    rows += [make_ride("0000") for _ in range(len(rows) // 4)] * 2
    return [
        dict(
            row,
            source_file=f"f{rng.randrange(6)}.csv",
            loaded_at=rng.choice(LOAD_TIMES),
        )
        for row in rows
    ]


def _random_weather_metrics(rng: Random) -> dict:
    values = (
        rng.choice((-3.5, 5, 18, 30.1)),
        rng.choice((0, 0, 0, 0, 0, 0.1, 2.5)),
        rng.randrange(30),
        4.4,
    )
    return {
        name: rng.choice((value,) * 9 + (None,))
        for name, value in zip(WEATHER_METRICS, values, strict=True)
    }


def raw_weather(rng: Random) -> list[dict]:
    rows = []
    for _ in range(900):
        time = rng.choice(DATES[2:]) + timedelta(
            hours=rng.randrange(24), minutes=rng.choice((0, 0, 0, 30))
        )
        metrics = {
            metric: rng.choice(ODD_NUMBERS) if value is None else str(value)
            for metric, value in _random_weather_metrics(rng).items()
        }
        rows.append(
            dict(
                metrics,
                weather_time=_random_time_string(rng, time),
                _ingested_at=rng.choice([None, *DATES[:2]]),
            )
        )
    return rows


def raw_holidays() -> list[dict]:
    dates = (
        "2021-12-25",
        " 2021-12-31 ",
        "2022-01-01T09:30",
        "2022-01-01",
        "2022-01-03",
        "2022-01-17",
        "2030-01-01",
    )
    names = ("Zest", "after Zest", "Zest ", "", None, 'Día, "Uno"', "Far off")
    pairs = [
        *zip(dates, names, strict=True),
        ("2021-12-25", " after"),
        *((time, "Odd") for time in ODD_TIMES),
    ]
    return [{"holiday_date": day, "holiday_name": name} for day, name in pairs * 2]


def weather_responses(rng: Random) -> list[dict]:
    def make_body(**overrides) -> str:
        times = [
            rng.choice(DATES) + timedelta(hours=rng.randrange(-30, 30))
            for _ in range(200)
        ]
        entries = [
            {"time": time.isoformat(timespec="minutes"), **_random_weather_metrics(rng)}
            for time in times
        ]
        entries += [
            {**entries[0], "time": time, "precipitation": " 1.5"}
            for time in (*ODD_TIMES, "2022-01-02")
        ]
        hourly = {
            field: [entry[field] for entry in entries] for field in entries[0]
        } | overrides
        return json.dumps({"elevation": 179, "hourly": hourly})

    usable = [
        make_body(),
        make_body(),
        make_body(),
        f" {make_body(precipitation=[0, 'x', True, 0.25])}\n",
        make_body(time=[]),
    ]
    malformed = [
        make_body()[:-1],
        make_body() + "}",
        f"[{make_body()}]",
        make_body().replace('"', "'"),
        make_body().replace("hourly", "Hourly"),
    ]
    payloads = [
        *usable,
        *malformed,
        make_body(wind_speed_10m=None),
        make_body(precipitation=3),
        "<html>",
        "null",
        "",
        None,
    ]
    responses = [(200, payload) for payload in payloads] + [
        (500, make_body()),
        (None, make_body()),
    ]
    return [
        {
            "response_id": response_id,
            "fetched_at": datetime(2022, 8, 9 + min(response_id, 1)),
            "start_date": date(2022, 1, 1),
            "end_date": date(2022, 1, 2),
            "http_status": status,
            "payload": payload,
        }
        for response_id, (status, payload) in enumerate(responses)
    ]


def holiday_responses() -> list[dict]:
    holidays = [
        {"date": row["holiday_date"], "name": row["holiday_name"], "types": []}
        for row in raw_holidays()
    ]
    responses = [
        (2021, "US", 200, json.dumps(holidays)),
        (2021, "US", 200, json.dumps([*holidays[:4], {}])),
        (2022, "US", 200, "[]"),
        (
            2022,
            "US",
            200,
            json.dumps([*holidays, {"date": "2022-02-01", "name": " two\nlines \\N"}]),
        ),
        (2022, "us", 200, json.dumps(holidays[:1])),
        (2022, "US", 404, json.dumps(holidays[:2])),
        (2023, "US", 200, json.dumps(holidays[:3])),
        *(
            (2022, "US", 200, payload)
            for payload in (
                json.dumps(holidays[0]),
                "[null]",
                "[{}, 1]",
                "[[]]",
                "[{}] x",
                None,
            )
        ),
    ]
    columns = ("response_id", "request_year", "country_code", "http_status", "payload")
    return [
        dict(
            zip(columns, (response_id, *response), strict=True),
            fetched_at=datetime(2022, 8, 1),
        )
        for response_id, response in enumerate(responses)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    return write_inputs(
        folder,
        raw_trips=raw_trips(rng),
        raw_weather=raw_weather(rng),
        raw_holidays=raw_holidays(),
        weather_responses=weather_responses(rng),
        holiday_responses=holiday_responses(),
    )

"""Test column expressions against Python reference implementations. The malformed values are synthetic."""

import math
import re
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from pedalflow.functions import bands, clock
from pedalflow.functions.geo import distance_km, in_service_area
from pedalflow.functions.parsing import parse_number, parse_time
from pedalflow.sources.tables import small_table


def evaluate(spark, expression, rows, schema):
    """Evaluate the expression for each row using Spark codegen, as it would run on a real table."""
    indexed_df = small_table(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        f"number int, {schema}",
    )
    return [
        value
        for _, value in sorted(
            indexed_df.repartition(1).select("number", expression).collect()
        )
    ]


def generate_misspellings(
    originals: list[str], alphabet: str, count: int = 30_000
) -> list[str]:
    rng, texts = Random(0), list(originals)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def parse_reference_timestamp(text: str) -> datetime | None:
    match = re.fullmatch(
        r" *(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?)? *",
        text,
        re.ASCII,
    )
    if not match:
        return None
    *datetime_parts, fraction = match.groups("0")
    try:
        return datetime(*map(int, datetime_parts), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None


def parse_reference_number(text: str) -> float | None:
    match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII)
    return float(text) if match and math.isfinite(float(text)) else None


def test_parse_time_accepts_only_supported_formats(spark):
    originals = [
        "2022-03-13 02:30:59",
        "2024-02-29T23:59",
        "1969-12-31",
        "2022-01-05 08:00:00.1234567",
        "now",
    ]
    texts = generate_misspellings(
        [*originals, "2022-1-5 8:00:00   ", "0000-01-01 00:00:00"],
        "0123469 -:.T+Z\t\n٣",
    )
    parsed = evaluate(
        spark, parse_time("text"), [(text,) for text in texts], "text string"
    )
    assert [
        (text, value)
        for text, value in zip(texts, parsed)
        if value != parse_reference_timestamp(text)
    ] == []


def test_parse_number_accepts_only_supported_formats(spark):
    originals = [
        "41.88",
        "-87.630001",
        ".5",
        "5.",
        "1e3",
        "1e999",
        "NaN",
        "Infinity",
        "inf",
        "0x1p3",
        "9" * 400,
    ]
    texts = generate_misspellings(originals, "019 +-.,eEdfxp_\t\n٣")
    parsed = evaluate(
        spark, parse_number("text"), [(text,) for text in texts], "text string"
    )
    assert [
        (text, value)
        for text, value in zip(texts, parsed)
        if value != parse_reference_number(text)
    ] == []


TIMES = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2021, 11, 7, 1, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1900, 1, 1, 0, 59, 59, 1),
    datetime(9999, 12, 30, 12),
]


def test_hour_truncation_uses_wall_clock_time(spark):
    hours = evaluate(
        spark,
        clock.hour_start(clock.epoch_hours("t")),
        [(time,) for time in TIMES],
        "t timestamp_ntz",
    )
    assert hours == [time.replace(minute=0, second=0, microsecond=0) for time in TIMES]


def test_seconds_between_ignores_fractional_seconds_and_dst(spark):
    pairs = [
        (time, time.replace(microsecond=0) + timedelta(minutes=80)) for time in TIMES
    ]
    assert set(
        evaluate(
            spark,
            clock.seconds_between("a", "b"),
            pairs,
            "a timestamp_ntz, b timestamp_ntz",
        )
    ) == {4800}


def test_minutes_are_exact_to_six_decimals_for_every_possible_duration(spark):
    expected = F.expr("round(CAST(id AS DECIMAL(20, 10)) / 60, 6) * 1000000")
    assert (
        spark.range(90_000)
        .where(clock.seconds_to_microminutes(F.col("id")) != expected)
        .isEmpty()
    )


def test_dayparts(spark):
    hours = [(datetime(2022, 3, 13, hour, 59),) for hour in range(24)]
    expected = (
        ["overnight"] * 6
        + ["morning"] * 6
        + ["afternoon"] * 6
        + ["evening"] * 5
        + ["overnight"]
    )
    assert evaluate(spark, bands.daypart("t"), hours, "t timestamp_ntz") == expected


@pytest.mark.parametrize(
    ("bucket", "expected"),
    [
        (
            bands.temp_bucket,
            {4.999: "cold", 5.0: "mild", 17.999: "mild", 18.0: "warm", None: "warm"},
        ),
        (
            bands.precip_bucket,
            {-0.1: "light", 0.0: "none", 2.4: "light", 2.5: "heavy", None: "heavy"},
        ),
    ],
)
def test_bucket_boundaries(spark, bucket, expected):
    assert evaluate(
        spark, bucket("x"), [(value,) for value in expected], "x double"
    ) == list(expected.values())


def test_service_area_has_inclusive_bounds_and_three_valued_null_logic(spark):
    expected = {(41.6, -88.0): True, (42.1, -87.4): True, (42.2, -87.6): False}
    expected |= {(None, -80.0): False, (None, -87.6): None}
    assert evaluate(
        spark, in_service_area("a", "b"), list(expected), "a double, b double"
    ) == list(expected.values())


def test_distances(spark):
    pairs = [
        (41.0, -87.0, 42.0, -87.0),
        (41.88, -87.63, 41.88, -87.63),
        (0.0, 0.0, 0.0, 90.0),
    ]
    actual = evaluate(
        spark, distance_km(*"abcd"), pairs, "a double, b double, c double, d double"
    )
    assert actual == pytest.approx([6371 * math.pi / 180, 0, 6371 * math.pi / 2])

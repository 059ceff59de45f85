"""Tests that uniqueness checks, which compare hashes first, stay exact under hash collisions."""

import pytest
from pyspark.sql import functions as F

from pedalflow.quality import checks
from pedalflow.sources.tables import small_table


@pytest.mark.parametrize("broadcast_digests", [0, checks.BROADCAST_DIGESTS])
def test_hash_collisions_are_not_counted_as_duplicates(
    spark, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(checks, "BROADCAST_DIGESTS", broadcast_digests)
    monkeypatch.setattr(F, "xxhash64", F.length)
    rows = [("a", "x"), ("b", "x"), ("c", "y"), ("dd", "y"), (None, "z"), (None, None)]
    df = small_table(spark, rows, "sound string, repeated string")
    quality_checks = [
        checks.unique("t", "sound"),
        checks.unique("t", "repeated"),
        checks.not_null("t", "sound"),
    ]
    quality_checks.append(checks.accepted_values("t", "repeated", ["x"]))
    assert [
        row.failures
        for row in checks.run_checks({"t": df}, quality_checks).results.collect()
    ] == [0, 2, 2, 2]

"""Test that the Bloom filter has no false negatives, even when saturated."""

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import membership


@pytest.mark.parametrize(("words", "most"), [(membership.MAX_WORDS, 1100), (4, 20_000)])
def test_no_false_negatives_and_few_false_positives_until_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(membership, "MAX_WORDS", words)
    df = spark.range(20_000).selectExpr("id", "string(nullif(id, 0)) AS name")
    might_contain = membership.bloom_might_contain(
        F.col("name"), df.where("id < 1000").select("name")
    )
    matched_ids = {row.id for row in df.where(might_contain).collect()}
    assert matched_ids >= set(range(1000)) and len(matched_ids) <= most
    assert df.where(~might_contain).count() == 20_000 - len(matched_ids)


def test_empty_bloom_filter_matches_no_rows(spark):
    assert (
        spark.range(100)
        .where(membership.bloom_might_contain(F.col("id"), spark.range(0)))
        .isEmpty()
    )

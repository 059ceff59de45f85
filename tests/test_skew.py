"""Tests for joins on skewed keys and for scratch table cleanup."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pedalflow.graphs.components import label_components
from pedalflow.operators.skew import salted_join
from pedalflow.sources.scratch import keeps_only_result, materialize, scratch_scope


def make_skewed_tables(spark, n_rows):
    """Return a skewed table (a third of keys are 0, a few are null) and a lookup missing every fifth key."""
    skewed_df = spark.range(n_rows).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id DIV 4 END AS key"
    )
    return skewed_df, materialize(
        skewed_df.groupBy("key").count().where("key IS NULL OR key % 5 != 1")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_even_with_wrong_size_estimates(
    spark, all_keys_hot, how
):
    skewed_df, lookup_df = make_skewed_tables(spark, 600)
    lookup_df = lookup_df.withColumn("guess", F.expr("nullif(key % 9, 4)"))
    expected = Counter(skewed_df.join(lookup_df, "key", how).collect())
    for size_column in ("count", "guess"):
        assert (
            Counter(
                salted_join(skewed_df, lookup_df, ["key"], size_column, how).collect()
            )
            == expected
        )


def test_hot_key_is_distributed_evenly_across_partitions(spark, all_keys_hot):
    joined_df = salted_join(
        *make_skewed_tables(spark, 9000), ["key"], "count"
    ).withColumn("task", F.spark_partition_id())
    rows_per_partition = Counter(
        row.task for row in joined_df.collect() if row.key == 0
    )
    assert (
        len(rows_per_partition) == 8
        and max(rows_per_partition.values()) < 1.5 * rows_per_partition.total() / 8
    )


def test_salted_join_handles_empty_lookup_and_rejects_full_outer_join(spark):
    skewed_df, lookup_df = make_skewed_tables(spark, 10)
    assert (
        salted_join(skewed_df, lookup_df.limit(0), ["key"], "count", "left").count()
        == 10
    )
    with pytest.raises(ValueError):
        salted_join(skewed_df, lookup_df, ["key"], "count", "full")


def test_labels_connected_components_with_high_degree_nodes(spark, all_keys_hot):
    edges_df = spark.range(2, 400).selectExpr(
        "id", "if(id < 398, 398 + id % 2, id % 2) AS other"
    )
    components_df = label_components(spark.range(401), "id", edges_df)
    assert dict(components_df.collect()) == {node: node % 2 for node in range(400)} | {
        400: 400
    }


def all_files_exist(files):
    return all(Path(urlparse(file).path).exists() for file in files)


def test_scratch_scope_deletes_only_its_own_tables_and_step_keeps_only_result(spark):
    files = {"earlier": materialize(spark.range(2)).inputFiles()}

    @keeps_only_result
    def build_self_union():
        intermediate_df = materialize(spark.range(3))
        files["on the way"] = intermediate_df.inputFiles()
        return intermediate_df.union(intermediate_df)

    with pytest.raises(InterruptedError), scratch_scope():
        result_df = build_self_union()
        files["result"] = result_df.inputFiles()
        assert result_df.count() == 6 and not all_files_exist(files["on the way"])
        raise InterruptedError
    assert all_files_exist(files["earlier"]) and not all_files_exist(files["result"])

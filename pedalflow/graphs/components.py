"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs O(log^2 n)
iterations even for a long chain, never increases the edge count, and never collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.skew import salted_join
from pedalflow.sources.scratch import Passes


def label_components(nodes: DataFrame, key: str, raw_edges: DataFrame) -> DataFrame:
    """Add a `component` column holding the smallest key in each node's connected component.

    `raw_edges` has two columns of node keys. Edge direction, duplicates and self-loops are ignored.
    """
    passes = Passes()
    edges = passes.advance(_orient_edges(raw_edges.toDF("a", "b")))
    while (
        not (hubs := passes.store(_find_hubs(edges)))
        .where("lowest IS NOT NULL")
        .isEmpty()
    ):
        edges = passes.advance(_small_star(_large_star(edges, hubs)))
    passes.keep_only(edges)
    roots = edges.toDF(key, "component")
    return nodes.join(roots, key, "left").withColumn(
        "component", F.coalesce("component", key)
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger key to the smaller, dropping self-loops and duplicates."""
    return (
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, hubs.withColumnRenamed("node", "low"), ["low"], "degree", "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    joined = edges.join(_get_min_neighbours(edges), F.expr("high = node"))
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _find_hubs(edges: DataFrame) -> DataFrame:
    """Return the nodes with degree > 1, each with its minimum smaller neighbour as `lowest`.

    Once every component is a star, `lowest` is null for all of them.
    """
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
    return (
        endpoints.groupBy("node")
        .agg(F.min("smaller").alias("lowest"), F.count("*").alias("degree"))
        .where("degree > 1")
    )

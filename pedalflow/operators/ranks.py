"""Exact medians and percentiles computed from histograms, to avoid loading all of a group's values into one task.

A histogram has the grouping keys, a `value` column, and `n`, the number of rows with that value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `below`, the number of rows in the group with a smaller value, and `total`, the group's row count.

    Each group's histogram is sorted in a single task, so the cardinality of `value` must be bounded.
    """
    window = Window.partitionBy(*keys).orderBy("value")
    cumulative_count = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.withColumns(
        {"below": cumulative_count - F.col("n"), "total": total}
    )


def value_at_rank(rank_expr: str) -> Column:
    """Aggregate `with_ranks` output to the value at a zero-based rank, given as a SQL expression over `total`."""
    return F.expr(f"max(CASE WHEN below <= {rank_expr} THEN value END)")


def middle_sum() -> Column:
    """Aggregate `with_ranks` output to the sum of the two middle values, which is twice the median."""
    return value_at_rank("(total - 1) DIV 2") + value_at_rank("total DIV 2")


def exact_median(
    histogram: DataFrame, keys: Sequence[str], bin_width: float
) -> DataFrame:
    """Compute the exact median of groups that may have too many distinct values for a single task.

    Values are counted per bin first, then ranked individually only within the one or two bins that contain the
    group's middle values. Keys must be non-null. The histogram is scanned twice.
    """
    binned = histogram.withColumn("bin", F.floor(F.col("value") / bin_width))
    bin_counts = binned.groupBy(*keys, F.col("bin").alias("value")).agg(
        F.sum("n").alias("n")
    )
    median_bins = (
        with_ranks(bin_counts, keys)
        .where("below <= total DIV 2 AND below + n > (total - 1) DIV 2")
        .selectExpr(*keys, "value AS bin", "below AS below_bin", "total AS group_total")
    )
    return (
        with_ranks(binned.join(median_bins, [*keys, "bin"]), [*keys, "bin"])
        .selectExpr(
            *keys, "value", "below_bin + below AS below", "group_total AS total"
        )
        .groupBy(*keys)
        .agg((middle_sum() / 2).alias("median"))
    )

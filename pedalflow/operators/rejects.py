"""Raw rows rejected during cleaning, labelled with their rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.trips import (
    may_be_duplicate,
    pack_trip,
    rejection_reason,
    cast_trips,
)
from pedalflow.sources.scratch import materialize


def get_rejected_rows(raw_trips: DataFrame) -> DataFrame:
    """Return the rejected raw rows unchanged, with an outcome of "duplicate" or their `rejection_reason`.

    Most rides have a single valid row, which is filtered out at scan time. Only the rest are materialized and shuffled.
    """
    typed = cast_trips(
        raw_trips.withColumn("original", F.struct(*raw_trips.columns)), "original"
    )
    return _get_rejected_duplicates(
        typed.where(
            may_be_duplicate(raw_trips) | rejection_reason().isNotNull()
        ).select("original.*")
    )


def _get_rejected_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the rows dropped by deduplication, plus any surviving row that fails validation.

    Rows are materialized with a unique id so that exact duplicates stay distinguishable. The surviving rows are
    joined back on that id, which avoids skew from heavily duplicated rides.
    """
    with_row_ids = materialize(
        candidates.withColumn("copy_no", F.monotonically_increasing_id())
    )
    deduplicated = (
        cast_trips(with_row_ids, "copy_no")
        .groupBy("ride_id")
        .agg(F.min(F.struct(pack_trip().alias("copy"), "copy_no")).alias("best"))
        .select(
            "best.copy_no",
            F.coalesce(rejection_reason("best.copy."), F.lit("kept")).alias("outcome"),
        )
    )
    with_outcomes = with_row_ids.join(deduplicated, "copy_no", "left").fillna(
        "duplicate", ["outcome"]
    )
    return with_outcomes.where("outcome != 'kept'").drop("copy_no")


def outcome_counts(raw_trips: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the row count and share of all raw rows per outcome. Rows that were not rejected count as "kept"."""
    total = raw_trips.agg(F.count("*")).scalar()
    kept_summary = rejected.agg(F.count("*").alias("removed")).select(
        F.lit("kept"), total - F.col("removed")
    )
    return (
        rejected.groupBy("outcome")
        .agg(F.count("*").alias("row_count"))
        .union(kept_summary)
        .where("row_count > 0")
        .withColumn("share", F.col("row_count") / total)
    )

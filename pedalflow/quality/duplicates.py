"""Detect duplicates in the raw trips: files loaded twice, and conflicting records for the same ride."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.trips import TYPED_COLUMNS, may_be_duplicate, cast_trips
from pedalflow.schemas import LOAD_KEY, TRIP_FIELDS
from pedalflow.sources.scratch import materialize


def _ride_counts_per_file(raw_trips: DataFrame) -> DataFrame:
    trips_with_id = raw_trips.where("ride_id IS NOT NULL")
    return trips_with_id.groupBy("source_file", "ride_id").agg(
        F.count("*").alias("copies")
    )


def double_loads(raw_trips: DataFrame) -> DataFrame:
    """Count ride ids by file and number of occurrences. Flag a file as loaded twice if every id is duplicated."""
    return (
        _ride_counts_per_file(raw_trips)
        .groupBy("source_file", "copies")
        .agg(F.count("*").alias("n_keys"))
        .withColumn(
            "doubled", F.min("copies").over(Window.partitionBy("source_file")) > 1
        )
    )


def duplicate_uploads(raw_trips: DataFrame) -> DataFrame:
    """Match each load to the earliest load with identical rows, regardless of file name or row order.

    Loads are compared by row count and two sums of 64-bit row hashes, which avoids shuffling the trips.
    """
    # Hashing skips nulls, so their positions are hashed as well.
    hash_inputs = [*TRIP_FIELDS, *map(F.isnull, TRIP_FIELDS)]
    checksums = (
        F.sum(F.xxhash64(F.lit(salt), *hash_inputs).cast("decimal(20, 0)"))
        for salt in range(2)
    )
    join_keys = ["row_count", "fingerprint"]
    loads = materialize(
        raw_trips.groupBy(*LOAD_KEY).agg(
            F.count("*").alias("row_count"), F.struct(*checksums).alias("fingerprint")
        )
    )
    current_load = F.struct("loaded_at", "source_file")
    return loads.join(
        loads.groupBy(join_keys).agg(F.min(current_load).alias("first")), join_keys
    ).select(
        *LOAD_KEY,
        "row_count",
        F.col("first.source_file").alias("first_file"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        (current_load != F.col("first")).alias("is_repeat"),
    )


def conflicting_duplicates(raw_trips: DataFrame) -> DataFrame:
    """Return the rides whose duplicate records conflict after casting, with the columns that differ.

    Candidate duplicates are found from ride_id alone, so very few other rows are cast, shuffled and compared.
    """
    trips_with_id = raw_trips.where("ride_id IS NOT NULL")
    candidates = materialize(
        cast_trips(trips_with_id.where(may_be_duplicate(trips_with_id)), "source_file")
    )

    differing_columns_sql = ", ".join(
        f"if(min({column}) != max({column}) OR count({column}) NOT IN (0, count(*)), '{column}', NULL)"
        for column in sorted(set(TYPED_COLUMNS) - {"ride_id"})
    )
    conflicts = (
        candidates.groupBy(*TYPED_COLUMNS)
        .count()
        .groupBy("ride_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.expr(f"concat_ws(',', {differing_columns_sql}) AS differing_columns"),
            F.expr(
                "coalesce(date(min(started_at)) != date(max(started_at)), false) AS moves_date"
            ),
        )
        .where("versions > 1")
    )
    file_counts = (
        _ride_counts_per_file(candidates)
        .groupBy("ride_id")
        .agg(F.count("*").alias("files"))
    )
    return conflicts.join(file_counts, "ride_id").select(
        "ride_id", "copies", "versions", "files", "differing_columns", "moves_date"
    )

"""Salted many-to-one joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 4096
# Together these limit the hot-key broadcast to 16 MB.
MAX_HOT_KEYS, MAX_KEY_BYTES = 1 << 16, 256


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], size: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread their rows across tasks.

    `lookup` is a materialized table with one row per key, whose `size` column estimates that key's row count in `df`.
    For keys above the skew threshold, each row is salted with a hash of its columns and the lookup row is replicated
    for every salt value, so inaccurate estimates and task retries cannot change the result. Keys longer than
    `MAX_KEY_BYTES` are not salted.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched parts of a lookup row."
        )
    total_rows, max_key_rows = (
        value or 0 for value in lookup.select(F.sum(size), F.max(size)).first()
    )
    skew_threshold = max(ROWS_PER_PART, total_rows // MAX_HOT_KEYS)
    if max_key_rows <= skew_threshold:
        return df.join(lookup, list(on), how)

    is_hot_key = (F.col(size) > skew_threshold) & (
        F.octet_length(F.to_json(F.struct(*on))) <= MAX_KEY_BYTES
    )
    num_salts = (
        F.when(is_hot_key, F.ceil(F.col(size) / skew_threshold))
        .otherwise(1)
        .cast("int")
    )
    hot_keys = F.broadcast(
        lookup.where(is_hot_key).select(*on, num_salts.alias("_parts"))
    )
    salt = F.when(F.col("_parts").isNull(), 0).otherwise(
        F.pmod(F.hash(*df.columns), F.col("_parts"))
    )
    salted = (
        df.join(hot_keys, list(on), "left").withColumn("_part", salt).drop("_parts")
    )
    replicated_lookup = lookup.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*on, "_part"], how).drop("_part")

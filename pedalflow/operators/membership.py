"""A Bloom filter as a Spark expression, used at scan time to identify rows that do not need to be shuffled."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 21


def bloom_might_contain(value: Column, keys: DataFrame) -> Column:
    """Test `value` against a Bloom filter built from the single-column DataFrame `keys`.

    The result is never null and has no false negatives, even for a null key. `value` must have the same type as the
    keys, which are read eagerly. The filter uses at most 16 MB: its false positive rate is about 1% at ten million
    keys and increases beyond that.
    """
    key = F.col(keys.columns[0])
    masks = (
        keys.groupBy(_word_index(key, MAX_WORDS).alias("word"))
        .agg(F.bit_or(_bit_mask(key)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(min(1 << (2 * len(masks) // 3).bit_length(), MAX_WORDS), np.int64)
    np.bitwise_or.at(
        bitset, masks["word"].to_numpy() % len(bitset), masks["bits"].to_numpy()
    )
    # Use a scalar subquery because a literal would be printed in full in every query plan description.
    bloom_df = keys.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, len(bitset)], bitset)})
    )
    return (
        F.get(bloom_df.scalar(), _word_index(value, len(bitset)))
        .bitwiseAND(_bit_mask(value))
        .eqNullSafe(_bit_mask(value))
    )


def _word_index(value: Column, words: int) -> Column:
    return F.xxhash64(value).bitwiseAND(words - 1).cast("int")


def _bit_mask(value: Column) -> Column:
    bit_positions = (
        F.shiftright(F.xxhash64(value), shift).bitwiseAND(63).cast("int")
        for shift in range(40, 64, 6)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)

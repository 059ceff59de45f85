"""A fixed-size Bloom filter, which lets a scan skip rows that a later exact join would discard."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26
_SHIFTS = (0, 32)


def broadcast_bloom_filter(hashes_df: DataFrame) -> Broadcast:
    """Broadcast an 8 MB Bloom filter of a single column of 64-bit hashes. More hashes only add false positives."""
    hash_col = F.col(hashes_df.columns[0])
    bits_df = hashes_df.select(
        F.explode(
            F.array(
                *(
                    F.shiftrightunsigned(hash_col, shift).bitwiseAND(FILTER_BITS - 1)
                    for shift in _SHIFTS
                )
            )
        )
    ).toDF("bit")
    bitmasks = (
        bits_df.groupBy(F.expr("bit >> 6 AS cell"))
        .agg(F.expr("bit_or(1L << int(bit & 63)) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(FILTER_BITS // 64, "<i8")
    bitset[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def might_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter. There are no false negatives."""
    candidates = np.arange(len(hashes))
    for shift in _SHIFTS:
        bit_indices = (hashes[candidates] >> np.uint64(shift)).astype(np.int64) & (
            FILTER_BITS - 1
        )
        candidates = candidates[
            ((bitset[bit_indices >> 3] >> (bit_indices & 7)) & 1) > 0
        ]
    return candidates

"""Vectorised NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive values.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `target_bytes` of `text`, to bound task memory."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(
            mark_run_starts(end_offsets // target_bytes)
        ).tolist()
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise hold their peak memory while other stages run.
    pa.default_memory_pool().release_unused()


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first position and every position where any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. The input array is sorted in place."""
    values.sort()
    return values[mark_run_starts(values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently, so that other segments cannot affect its floating-point rounding."""
    sums = np.zeros(len(offsets) - 1)
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        values.astype(np.float64), offsets[:-1][is_non_empty]
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, so that every output bit depends on every input bit."""
    mixed = values * np.uint64(GOLDEN_RATIO_64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(GOLDEN_RATIO_64)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def to_utf8_bytes(strings: pa.Array) -> np.ndarray:
    """Return each string as UTF-8 encoded Python `bytes`."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a string or binary array."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and bytes. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.astype(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts: text i is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every sliding window of `width` words that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )


def split_words(strings: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(strings)
    flat_tokens = tokens.flatten()
    is_non_empty = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = flat_tokens.filter(is_non_empty).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()],
    )


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each `values[start:end]`."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(values) + 1, base, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * compute_powers(GOLDEN_RATIO_64)[:-1], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * compute_powers(pow(GOLDEN_RATIO_64, -1, 2**64))[starts]
    )

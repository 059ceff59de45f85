"""Bounded Levenshtein distance checks for pairs of strings."""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pedalflow.llm.arrays import mix64

SKETCH_BITS_PER_EDIT = 4
_MIN_BAND_WIDTH = 64
# Longer strings benefit more from the fast paths in `within_edit_distance` than from vectorization.
_MAX_VECTORIZED_LENGTH = 3000
_MAX_VECTORIZED_CELLS = 1 << 24


def bigram_sketch(line: str) -> np.uint64:
    """Return a 64-bit parity sketch of hashed character bigrams. An edit flips at most `SKETCH_BITS_PER_EDIT` bits."""
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)
    bins = mix64((code_points[:-1] << np.uint64(32)) | code_points[1:]) >> np.uint64(58)
    return np.bitwise_xor.reduce(np.uint64(1) << bins)


def within_edit_distance(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between `a` and `b`, in code points, is at most `limit`."""
    if abs(len(a) - len(b)) > limit:
        return False
    for _ in ("prefix", "suffix"):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    # The cost per column is proportional to the band width, so try narrow bands first.
    trial_limit = _MIN_BAND_WIDTH
    while 4 * trial_limit < limit:
        if (
            abs(len(a) - len(b)) <= trial_limit
            and _banded_distance(a, b, trial_limit) <= trial_limit
        ):
            return True
        trial_limit *= 4
    return _banded_distance(a, b, limit) <= limit


def pairs_within_edit_distance(
    a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Vectorized `within_edit_distance` for arrays of strings. Fastest when all strings have similar lengths."""
    a_lengths, b_lengths = (
        np.fromiter(map(len, strings), np.int64, len(strings)) for strings in (a, b)
    )
    shorter, longer = np.where(a_lengths <= b_lengths, [a, b], [b, a])
    lengths = np.maximum(a_lengths, b_lengths)
    is_match = np.abs(a_lengths - b_lengths) <= limits
    vectorizable = np.flatnonzero(is_match & (lengths <= _MAX_VECTORIZED_LENGTH))
    chunk_size = (
        _MAX_VECTORIZED_CELLS
        // int((lengths * (2 * limits + 16))[vectorizable].max(initial=1))
        + 1
    )
    for chunk in (
        vectorizable[start : start + chunk_size]
        for start in range(0, len(vectorizable), chunk_size)
    ):
        is_match[chunk] = (
            _banded_distances(shorter[chunk], longer[chunk], limits[chunk])
            <= limits[chunk]
        )
    for index in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
        is_match[index] = within_edit_distance(a[index], b[index], int(limits[index]))
    return is_match


def _common_prefix_length(a: str, b: str) -> int:
    return bisect_left(
        range(min(len(a), len(b))), True, key=lambda i: a[: i + 1] != b[: i + 1]
    )


def _banded_distance(a: str, b: str, limit: int) -> int:
    """Return the edit distance if it is at most `limit`, otherwise some value greater than `limit`.

    Uses Myers' bit-vector algorithm on a diagonal band, following Hyyrö, "A Bit-Vector Algorithm for Computing
    Levenshtein and Damerau Edit Distances" (2003). In column j, bit t represents row j - limit + t. `vp`/`vn` and
    `hp`/`hn` flag positive/negative vertical and horizontal deltas, and `d0` flags zero diagonal deltas.
    """
    band_mask = (1 << (2 * limit + 1)) - 1
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    final_diagonal = 1 << (limit + len(a) - len(b))
    distance = abs(len(a) - len(b))
    # Maps each character to the last column where it entered the band and its match mask at that column.
    char_masks: dict[str, tuple[int, int]] = {}
    last_row_bit = 1 << (2 * limit)
    for column in range(-limit, len(b)):
        if column + limit < len(a):
            last_column, mask = char_masks.get(a[column + limit], (column, 0))
            char_masks[a[column + limit]] = (
                column,
                (mask >> (column - last_column)) | last_row_bit,
            )
        if column < 0:
            continue
        last_column, mask = char_masks.get(b[column], (column, 0))
        matches = mask >> (column - last_column)
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        distance += not (d0 & final_diagonal)
        if distance > limit:
            break
        hp = vn | ~(d0 | vp)
        hn = d0 & vp
        vp = (hn | ~((d0 >> 1) | hp)) & band_mask
        vn = (d0 >> 1) & hp
    return distance


def _banded_distances(
    shorter: Sequence[str], longer: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Vectorized `_banded_distance`. Each pair occupies one bit-vector lane, whose top bit absorbs carries.

    All pairs end on the same diagonal. Both strings in a pair get the same padding, which preserves their distance.
    """
    length_diffs = np.array(
        [len(b) - len(a) for a, b in zip(shorter, longer, strict=True)]
    )
    n_columns = max(1, *map(len, longer))
    final_bit = int((limits - length_diffs).max()) // 2
    band_width = final_bit + int((limits + length_diffs).max()) // 2 + 1
    lane = np.arange(8 * (max(band_width, n_columns.bit_length()) // 8 + 1))

    def pack_bit_vector(bits: np.ndarray) -> int:
        packed = np.packbits(
            np.broadcast_to(bits, (len(limits), len(lane))), bitorder="little"
        )
        return int.from_bytes(packed.tobytes(), "little")

    patterns = _to_code_point_matrix(
        [a.rjust(final_bit + len(b)) for a, b in zip(shorter, longer, strict=True)],
        n_columns + len(lane),
    )
    windows = sliding_window_view(patterns, len(lane), axis=1).transpose(1, 0, 2)[
        :n_columns
    ]
    is_equal = np.equal(
        windows, _to_code_point_matrix(longer, n_columns).T[:, :, None], order="C"
    )
    band_mask = pack_bit_vector(lane < band_width)
    final_diagonal = pack_bit_vector(lane == final_bit)
    vn = pack_bit_vector(lane < final_bit + length_diffs[:, None])
    vp, d0_counts = band_mask ^ vn, 0
    for column in np.packbits(is_equal, bitorder="little").reshape(n_columns, -1):
        matches = int.from_bytes(column.tobytes(), "little")
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        d0_counts += d0 & final_diagonal
        hp = vn | (band_mask ^ (d0 | vp))
        d0_shifted = (d0 >> 1) & band_mask
        vp = (d0 & vp) | (band_mask ^ (d0_shifted | hp))
        vn = d0_shifted & hp
    counters = np.frombuffer(
        (d0_counts >> final_bit).to_bytes(len(limits) * len(lane) // 8, "little"),
        np.uint8,
    )
    count_bytes = counters.reshape(len(limits), -1)[:, :4]
    return (
        length_diffs + n_columns - count_bytes @ 256 ** np.arange(count_bytes.shape[1])
    )


def _to_code_point_matrix(strings: Sequence[str], length: int) -> np.ndarray:
    """Return one zero-padded row of code points per string, using the smallest dtype that fits."""
    code_points = (
        np.array(strings, f"<U{length}").view("<u4").reshape(len(strings), length)
    )
    return code_points.astype(np.min_scalar_type(code_points.max()))

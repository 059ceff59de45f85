"""Filter out long lines that have no near-duplicate, without shuffling their text.

Each line is reduced to a signature of two bits per character (`outline`) and a small character histogram (`tally`).
One edit to the line is at most one edit to either, so a segment-partition join on signatures that checks only
histograms has no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import (
    GOLDEN_RATIO_64,
    build_binary_array,
    lengths_to_offsets,
    distinct,
    flatten_bytes,
    concat_ranges,
    mark_run_starts,
    slice_text_batches,
)
from pedalflow.llm.line_tiles import Segments, band_ratio, process_tiles_in_rounds
from pedalflow.llm.segments import EditTolerance
from pedalflow.sources.scratch import materialize

CHARACTERS_PER_INDEX = 192 << 20
# Lines sharing a segment more frequent than this all pass the filter and are verified by the exact join.
CROWD = 256

# Index overhead per line, excluding its segments, measured in characters.
_LINE_OVERHEAD = 100
_HISTOGRAM_BINS = 32
_LOAD_BYTES, _LOAD_CHARACTERS = 8, 28
_SLICE_SIZE = 1 << 16
_NUMBER_BITS = np.uint64(24)
_NUMBER_MASK = np.uint64((1 << 24) - 1)


def find_candidate_digests(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the digests of all lines within the edit tolerance of a non-identical line.

    Expects (digest, length, line) rows. The result may include false positives.
    """
    signatures_df = materialize(
        lines.select("digest", "length", F.col("line").alias("text")).mapInArrow(
            _compute_signature_batches,
            "digest long, length int, outline binary, tally binary",
        )
    )
    length_counts = signatures_df.groupBy("length").count().toArrow().sort_by("length")
    if not len(length_counts):
        return signatures_df.select("digest")

    # Range-partition lines into tiles by length. Each line is indexed in its own tile, and probes that tile and
    # the preceding ones down to the shortest length it can match.
    lengths = length_counts["length"].to_numpy().astype(np.int64)
    sizes = length_counts["count"].to_numpy() * (lengths + _LINE_OVERHEAD)
    starts = _compute_length_offsets(lengths, sizes, tolerance)
    min_match_lengths = lengths - np.minimum(
        lengths // (tolerance.characters_per_edit + 1), tolerance.max_edits
    )
    first_tiles = (
        starts[np.searchsorted(lengths, min_match_lengths)] // CHARACTERS_PER_INDEX
    )
    layout = pa.table(
        {
            "length": length_counts["length"],
            "start": starts,
            "size": sizes,
            "first": first_tiles,
        }
    )
    tiled_df = (
        signatures_df.join(
            F.broadcast(lines.sparkSession.createDataFrame(layout)), "length"
        )
        .withColumn(
            "own", F.expr(f"(start + pmod(digest, size)) DIV {CHARACTERS_PER_INDEX}")
        )
        .withColumn("tile", F.explode(F.sequence("first", "own")))
        .selectExpr(*signatures_df.columns, "tile", "tile != own AS visits")
    )

    def filter_candidates(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("visits").mapInArrow(
            partial(_find_tile_candidates, tolerance=tolerance), "digest long"
        )

    n_tiles = int(starts[-1] + sizes[-1] - 1) // CHARACTERS_PER_INDEX + 1
    fanout = (starts + sizes // 2) // CHARACTERS_PER_INDEX - first_tiles + 1
    return process_tiles_in_rounds(
        tiled_df, n_tiles, int(sizes @ fanout), int(sizes.sum()), filter_candidates
    )


def _compute_length_offsets(
    lengths: np.ndarray, sizes: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Return the start offset for each line length, aligning every length band to a tile boundary."""
    is_band_start = mark_run_starts(np.log(lengths) // np.log(band_ratio(tolerance)))
    bands = np.cumsum(is_band_start) - 1
    starts = lengths_to_offsets(sizes)[:-1]
    tiles_per_band = -(
        -np.add.reduceat(sizes, np.flatnonzero(is_band_start)) // CHARACTERS_PER_INDEX
    )
    return (
        lengths_to_offsets(tiles_per_band)[bands] * CHARACTERS_PER_INDEX
        + starts
        - starts[is_band_start][bands]
    )


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 1 << 19):
        lengths = batch["length"].to_numpy().astype(np.int64)
        padding = -lengths % 4
        padded = pc.binary_join_element_wise(
            batch["text"].cast(pa.string()), pc.binary_repeat("\0", padding), ""
        )
        _, data = flatten_bytes(padded)
        # The last byte of a UTF-8 character contains the low bits of its code point.
        last_bytes = data[np.append((data[1:] & 0xC0) != 0x80, True)]
        # The multiplication packs the low two bits of four bytes into the product's top byte.
        signatures = (
            (last_bytes & 3).view("<u4") * np.uint32(0x01041040)
        ) >> np.uint32(24)
        offsets = np.arange(len(batch) + 1) * _HISTOGRAM_BINS
        bins = np.repeat(offsets[:-1], lengths + padding)
        bins += last_bytes & (_HISTOGRAM_BINS - 1)
        histograms = np.bincount(bins, minlength=offsets[-1])
        histograms[offsets[:-1]] -= padding
        signature_batch = batch.drop_columns("text").append_column(
            "outline",
            build_binary_array(lengths_to_offsets(lengths + padding) // 4, signatures),
        )
        yield signature_batch.append_column(
            "tally", build_binary_array(offsets, histograms)
        )


def _find_tile_candidates(
    batches: Iterator[pa.RecordBatch], tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    """Index a tile's own lines, which are sorted first, then probe with all lines. Probe-only lines are streamed."""
    buffered, batches = [], iter(batches)
    for batch in batches:
        buffered.append(batch)
        if batch["visits"].true_count:
            break
    if build_batches := [
        batch.slice(0, batch["visits"].false_count)
        for batch in buffered
        if batch["visits"].false_count
    ]:
        index = _SignatureIndex(build_batches, tolerance)
        for batch in chain(buffered, batches):
            yield batch.select(["digest"]).filter(index.meet(batch))
        yield pa.record_batch({"digest": index.met_digests()})


def _tallies(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["tally"])[1].reshape(-1, _HISTOGRAM_BINS)


class _SignatureIndex:
    """Inverted index over the signatures of distinct lines.

    Each entry packs a hash of a segment and its zone into the high bits and the line's row ID into the low bits.
    """

    def __init__(self, batches: list[pa.RecordBatch], tolerance: EditTolerance) -> None:
        self._characters_per_edit = tolerance.characters_per_edit
        self._digests = np.concatenate(
            [batch["digest"].to_numpy() for batch in batches]
        )
        self._lengths = np.concatenate(
            [batch["length"].to_numpy() for batch in batches], dtype=np.int64
        )
        self._tallies = np.concatenate([_tallies(batch) for batch in batches])
        self._met = np.zeros(len(self._digests), bool)
        max_length = int(self._lengths.max())
        self._segments = Segments.of(
            self._lengths, max_length + tolerance.edits(max_length), tolerance
        )

        self._entries = distinct(np.concatenate(list(self._own_entries(batches))))
        address_bits = len(self._entries).bit_length() + 1
        self._present = np.zeros(1 << address_bits, np.uint8)
        self._shift = np.uint64(64 - address_bits)
        for start in range(0, len(self._entries), _SLICE_SIZE):
            np.bitwise_or.at(
                self._present, *self._marks(self._entries[start : start + _SLICE_SIZE])
            )

    def meet(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a mask of lines that may match a non-identical indexed line, and flag those indexed lines too."""
        digests = batch["digest"].to_numpy()
        lengths = batch["length"].to_numpy()
        histograms = _tallies(batch)
        row_ids, starts, sizes = self._hits(batch)
        matched = np.zeros(len(batch), bool)
        matched[row_ids[sizes > CROWD]] = True
        sizes[sizes > CROWD] = 0
        chunk_starts = np.flatnonzero(mark_run_starts(np.cumsum(sizes) // _SLICE_SIZE))
        for chunk in (
            slice(*bounds) for bounds in pairwise([*chunk_starts, len(sizes)])
        ):
            probe_ids = np.repeat(row_ids[chunk], sizes[chunk])
            build_ids = (
                self._entries[concat_ranges(starts[chunk], sizes[chunk])] & _NUMBER_MASK
            ).view(np.int64)
            needs_check = (digests[probe_ids] != self._digests[build_ids]) & ~(
                matched[probe_ids] & self._met[build_ids]
            )
            probe_ids = probe_ids[needs_check]
            build_ids = build_ids[needs_check]
            limits = np.minimum(
                lengths[probe_ids] // self._characters_per_edit,
                self._segments.edits[build_ids],
            )
            length_diffs = np.abs(lengths[probe_ids] - self._lengths[build_ids])
            # An edit changes either two bins, or one bin and the length. Overflow can only underestimate a difference.
            l1_distances = (
                np.abs((histograms[probe_ids] - self._tallies[build_ids]).view(np.int8))
                .view(np.uint8)
                .sum(1, np.int64)
            )
            is_candidate = (length_diffs <= limits) & (
                l1_distances + length_diffs <= 2 * limits
            )
            matched[probe_ids[is_candidate]] = self._met[build_ids[is_candidate]] = True
        return matched

    def met_digests(self) -> np.ndarray:
        """Return the digests of the indexed lines flagged as candidates so far."""
        return self._digests[self._met]

    def _own_entries(self, batches: list[pa.RecordBatch]) -> Iterator[np.ndarray]:
        is_first = np.zeros(len(self._digests), bool)
        is_first[np.unique(self._digests, return_index=True)[1]] = True
        for batch_start, batch in zip(
            lengths_to_offsets([len(batch) for batch in batches])[:-1],
            batches,
            strict=True,
        ):
            for chunk_start, keys in self._keys(batch, *self._segments.own):
                row_ids = batch_start + chunk_start + np.arange(len(keys))
                entries = (keys & ~_NUMBER_MASK) | row_ids[:, None].astype(np.uint64)
                yield entries[self._segments.held_by(row_ids) & is_first[row_ids, None]]

    def _keys(
        self, batch: pa.RecordBatch, columns: np.ndarray, zones: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's starting row and a (segment, zone) hash for every row and position in `columns`."""
        offsets, data = flatten_bytes(batch["outline"])
        byte_indices = columns // 4
        shifts = (columns % 4 * 2).astype(np.uint64)
        salts = zones * np.uint64(GOLDEN_RATIO_64)
        n_bytes = int(byte_indices.max()) + 1
        signatures = sliding_window_view(
            np.pad(data, (0, n_bytes + _LOAD_BYTES)), n_bytes + _LOAD_BYTES
        )
        chunk_size = _SLICE_SIZE // max(len(columns), n_bytes) + 1
        for chunk_start in range(0, len(batch), chunk_size):
            rows = signatures[offsets[:-1][chunk_start : chunk_start + chunk_size]]
            keys = np.ndarray(
                (len(rows), n_bytes), "<u8", rows, strides=rows.strides
            ).take(byte_indices, axis=1)
            keys >>= shifts
            keys &= np.uint64(4 ** min(self._segments.width, _LOAD_CHARACTERS) - 1)
            keys += salts
            keys *= np.uint64(GOLDEN_RATIO_64)
            yield chunk_start, keys

    def _marks(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's byte index in the Bloom filter and the mask of its two bits within that byte."""
        hash_bits = (keys >> _NUMBER_BITS).astype(np.uint8)
        return (keys >> self._shift).view(np.int64), (1 << (hash_bits & 7)) | (
            1 << (hash_bits >> 5)
        )

    def _hits(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up the batch's segments and return row IDs with the start and size of each matching posting list."""
        probe_chunks = []
        for chunk_start, keys in self._keys(batch, *self._segments.probes):
            byte_indices, bit_masks = self._marks(keys)
            bloom_hits = np.flatnonzero(
                (self._present.take(byte_indices) & bit_masks) == bit_masks
            )
            probe_chunks.append(
                (keys.take(bloom_hits) & ~_NUMBER_MASK)
                | (chunk_start + bloom_hits // keys.shape[1]).astype(np.uint64)
            )
        probes = distinct(np.concatenate(probe_chunks))
        starts = np.searchsorted(self._entries, probes & ~_NUMBER_MASK)
        # Most posting lists have at most one entry, so their size is known without a second binary search.
        sizes = (
            (self._entries.take(starts, mode="clip") ^ probes) <= _NUMBER_MASK
        ).astype(np.int64)
        multi_entry = np.flatnonzero(
            (self._entries.take(starts + 1, mode="clip") ^ probes) <= _NUMBER_MASK
        )
        sizes[multi_entry] = (
            np.searchsorted(
                self._entries, probes[multi_entry] | _NUMBER_MASK, side="right"
            )
            - starts[multi_entry]
        )
        return (probes & _NUMBER_MASK).view(np.int64), starts, sizes

"""Segment-partition edit distance join for lines with a high edit limit.

These lines need a probe at nearly every character, so their keys would be many times larger than their text. Instead,
the lines that pass the `line_outlines` prefilter are shuffled into overlapping length bands, and each task indexes and
probes its band in memory. Bands too large for memory are split into blocks, with one task per pair of blocks (a tile).
Skewed groups of similar but non-matching lines are redistributed across several tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    distinct,
    concat_ranges,
    mark_run_starts,
)
from pedalflow.llm.edit_distance import pairs_within_edit_distance
from pedalflow.llm.line_groups import LINE_KEY, LINE_KEY_SCHEMA
from pedalflow.llm.line_outlines import find_candidate_digests
from pedalflow.llm.line_tiles import Segments, band_ratio, process_tiles_in_rounds
from pedalflow.llm.segments import EditTolerance
from pedalflow.operators.membership import bloom_might_contain
from pedalflow.sources.scratch import keeps_only_result, materialize, scratch_scope
from pedalflow.sources.tables import small_table

CHARACTERS_PER_BLOCK = 32 << 20
# A line that hits more index entries than this belongs to a skewed group.
ENTRIES_PER_LINE = 1 << 11
# Target number of index entry hits per task when splitting a skewed group.
ENTRIES_PER_SHARE = 1 << 21

_SLICE_CHARACTERS = _SLICE_PAIRS = 1 << 17
_HISTOGRAM_BINS = 96
_LOAD_BYTES = 8


@keeps_only_result
def later_long_copies(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the keys of (place, digest, length, line) rows within the tolerance of an earlier, non-identical line."""
    with scratch_scope():
        is_candidate = bloom_might_contain(
            F.col("digest"), find_candidate_digests(lines, tolerance)
        )
    candidates = materialize(
        lines.where(is_candidate).select("place.*", "length", "line")
    )
    band_sizes = (
        candidates.select(_candidate_length_bands(tolerance), "length")
        .groupBy("band")
        .agg(F.sum("length"))
        .collect()
    )
    layout, tile_ids, shuffled_chars = [], count(), 0
    for band, size in sorted(band_sizes, key=lambda row: -row[1]):
        tiles_by_block = [[] for _ in range(max(-(-size // CHARACTERS_PER_BLOCK), 2))]
        for left_tiles, right_tiles in combinations(tiles_by_block, 2):
            left_tiles.append(next(tile_ids))
            right_tiles.append(left_tiles[-1])
        layout.append((band, tiles_by_block))
        shuffled_chars += size * (len(tiles_by_block) - 1)
    tiles = F.broadcast(
        small_table(lines.sparkSession, layout, "band long, tiles array<array<int>>")
    )
    assigned_tiles = F.get("tiles", F.pmod(F.hash("line"), F.size("tiles")))
    tiled_lines = (
        candidates.select(*LINE_KEY, "line", _candidate_length_bands(tolerance))
        .join(tiles, "band")
        .select(*LINE_KEY, "line", F.explode(assigned_tiles).alias("tile"))
    )
    stored_chars = candidates.select(F.sum("length")).first()[0] or 0
    return process_tiles_in_rounds(
        tiled_lines,
        next(tile_ids),
        shuffled_chars,
        stored_chars,
        partial(_find_matched_line_keys, tolerance=tolerance),
    )


def _candidate_length_bands(tolerance: EditTolerance) -> Column:
    """Explode each line into its own length band and the bands of shorter lines it could match."""
    length = F.col("length")
    ratio = band_ratio(tolerance)
    edits = F.least(
        F.floor(length / (tolerance.characters_per_edit + 1)),
        F.lit(tolerance.max_edits),
    )
    return F.explode(
        F.sequence(
            *(F.floor(F.log(ratio, bound)) for bound in (length - edits, length))
        )
    ).alias("band")


def _find_matched_line_keys(tiles: DataFrame, tolerance: EditTolerance) -> DataFrame:
    schema = f"{LINE_KEY_SCHEMA}, line string, tile int, shares long, own_share long"
    skew_thresholds = ENTRIES_PER_LINE, ENTRIES_PER_SHARE
    tile_results = materialize(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: _match_tile(tile, tolerance, *skew_thresholds), schema
        )
    )
    skewed_matches = (
        tile_results.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
        )
        .repartition(
            int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "tile",
            "share",
        )
        .groupBy("tile", "share")
        .applyInArrow(
            lambda shard: _match_skewed_shard(shard, tolerance), LINE_KEY_SCHEMA
        )
    )
    return tile_results.where("shares IS NULL").select(*LINE_KEY).union(skewed_matches)


def _match_tile(
    rows: pa.Table,
    tolerance: EditTolerance,
    max_entries_per_line: int,
    entries_per_shard: int,
) -> pa.Table:
    """Return the keys of a tile's matched lines, followed by its skewed group's rows if they need multiple shards.

    `shares` is the shard count. Each shard receives the whole group but checks only the lines assigned to it by
    `own_share`.
    """
    index = _TileIndex(rows, tolerance)
    hits = index.try_first_holders(np.ones(len(rows), bool))
    is_skewed = np.bincount(hits.numbers, hits.sizes, len(rows)) > max_entries_per_line
    skewed_hits = hits.where(is_skewed[hits.numbers])
    member_ids = index.involved_in(skewed_hits)
    skewed_rows = rows.take(index.order[member_ids])
    n_shards = min(
        int(skewed_hits.sizes.sum()) // entries_per_shard,
        4 * CHARACTERS_PER_BLOCK // max(skewed_rows.nbytes, 1),
    )
    index.try_holders(hits.where(~is_skewed[hits.numbers]) if n_shards > 1 else hits)
    shard_ids = np.where(
        is_skewed[member_ids], np.arange(len(member_ids)) % max(n_shards, 1), -1
    )
    skewed_rows = skewed_rows.append_column(
        "shares", [np.full(len(member_ids), n_shards)]
    ).append_column("own_share", [shard_ids])
    matched_keys = rows.select(LINE_KEY).take(index.order[index.matched])
    return pa.concat_tables(
        [
            matched_keys,
            skewed_rows if n_shards > 1 else skewed_rows.schema.empty_table(),
        ],
        promote_options="default",
    )


def _match_skewed_shard(shard: pa.Table, tolerance: EditTolerance) -> pa.Table:
    index = _TileIndex(shard, tolerance)
    index.try_holders(
        index.try_first_holders(
            pc.equal(shard["own_share"], shard["share"]).to_numpy()[index.order]
        )
    )
    return shard.select(LINE_KEY).take(index.order[index.matched])


class _Hits(NamedTuple):
    """Probe results: ascending line ids, each with the start and size of a run of matching entries of earlier lines."""

    numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "_Hits":
        return _Hits(*(column[selector] for column in self))


class _TileIndex:
    """In-memory inverted index over the `Segments` of lines of similar length.

    Line ids follow line key order, and `order` maps them to input rows. Each entry packs the hash of a segment and its
    zone into the high bits and the line id into the low bits. `matched` flags the lines found to be within the
    tolerance of an earlier, non-identical line.
    """

    def __init__(self, rows: pa.Table, tolerance: EditTolerance) -> None:
        self.order = pc.sort_indices(
            rows, [(name, "ascending") for name in LINE_KEY]
        ).to_numpy()
        self.matched = np.zeros(len(rows), bool)
        self._lines = rows["line"].to_numpy()[self.order]
        self._lengths = (
            pc.utf8_length(rows["line"]).to_numpy()[self.order].astype(np.int64)
        )
        self._longest = int(self._lengths.max())
        segments = Segments.of(self._lengths, self._longest, tolerance)
        self._edits = segments.edits
        self._width = segments.width
        self._probes = segments.probes
        self._number_mask = np.uint64((1 << len(rows).bit_length()) - 1)

        entries = []
        self._tallies = np.empty((len(rows), _HISTOGRAM_BINS), np.uint8)
        for line_ids, characters in self._slices():
            keys = self._numbered(
                self._keys(characters, *segments.own), line_ids[:, None]
            )
            entries.append(keys[segments.held_by(line_ids)])
            bins = (
                characters % _HISTOGRAM_BINS
                + np.arange(len(line_ids))[:, None] * _HISTOGRAM_BINS
            )
            histograms = np.bincount(
                bins.ravel(), minlength=len(line_ids) * _HISTOGRAM_BINS
            )
            self._tallies[line_ids] = histograms.reshape(-1, _HISTOGRAM_BINS)
        self._entries = distinct(np.concatenate(entries))

    def try_first_holders(self, wanted: np.ndarray) -> _Hits:
        """Compare the `wanted` lines with the first line indexed under each segment, and return the remaining hits.

        This resolves most lines in a large near-duplicate group without enumerating their pairs.
        """
        remaining_hits = []
        for hits in (
            batch_hits.where(wanted[batch_hits.numbers]) for batch_hits in self._hits()
        ):
            self.try_holders(hits._replace(sizes=np.minimum(hits.sizes, 1)))
            remaining_hits.append(
                hits.where((hits.sizes > 1) & ~self.matched[hits.numbers])
            )
        line_ids, starts, sizes = map(np.concatenate, zip(*remaining_hits, strict=True))
        return _Hits(line_ids, starts + 1, sizes - 1)

    def try_holders(self, hits: _Hits) -> None:
        """Verify each line's candidates in growing batches, most likely first, until one matches."""
        for later_ids, earlier_ids, edit_limits in self._candidates(hits):
            ranks, rank_limit = (
                np.arange(len(later_ids)) - np.searchsorted(later_ids, later_ids),
                1,
            )
            while len(later_ids):
                in_batch = ranks < rank_limit
                is_match = pairs_within_edit_distance(
                    self._lines[later_ids[in_batch]],
                    self._lines[earlier_ids[in_batch]],
                    edit_limits[in_batch],
                )
                self.matched[later_ids[in_batch][is_match]] = True
                is_pending = ~in_batch & ~self.matched[later_ids]
                later_ids, earlier_ids, edit_limits, ranks = (
                    column[is_pending]
                    for column in (later_ids, earlier_ids, edit_limits, ranks)
                )
                rank_limit *= 8

    def involved_in(self, hits: _Hits) -> np.ndarray:
        """Return the distinct ids of the probing and indexed lines in `hits`."""
        n_positions = len(self._entries) + 1
        deltas = np.bincount(hits.starts, minlength=n_positions) - np.bincount(
            hits.starts + hits.sizes, minlength=n_positions
        )
        indexed_ids = (
            self._entries[np.flatnonzero(np.cumsum(deltas, out=deltas))]
            & self._number_mask
        )
        return distinct(np.concatenate([hits.numbers, indexed_ids.astype(np.int64)]))

    def _slices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of first-occurrence line ids, each with a padded matrix of their characters' low bytes."""
        reversed_ids = range(len(self._lines) - 1, -1, -1)
        first_ids = np.sort(
            np.fromiter(
                dict(zip(self._lines[::-1], reversed_ids, strict=True)).values(),
                np.int64,
            )
        )
        batch_size = _SLICE_CHARACTERS // self._longest + 1
        for line_ids in np.split(
            first_ids, range(batch_size, len(first_ids), batch_size)
        ):
            padded = self._lines[line_ids].astype(f"<U{self._longest + _LOAD_BYTES}")
            yield line_ids, padded.view("<u4").astype(np.uint8).reshape(
                len(line_ids), -1
            )

    def _keys(
        self, characters: np.ndarray, columns: np.ndarray, zones: np.ndarray
    ) -> np.ndarray:
        """For every row, hash the segment at each offset in `columns` together with that offset's zone."""
        packed_bytes = np.ndarray(
            (len(characters), self._longest),
            "<u8",
            characters,
            strides=characters.strides,
        )
        packed_bytes = packed_bytes & np.uint64(
            (1 << 8 * min(self._width, _LOAD_BYTES)) - 1
        )
        hashes = np.zeros((len(characters), self._longest - self._width + 1), np.uint64)
        for offset in (
            *range(0, self._width - _LOAD_BYTES, _LOAD_BYTES),
            max(self._width - _LOAD_BYTES, 0),
        ):
            hashes += packed_bytes[:, offset : offset + hashes.shape[1]]
            hashes *= np.uint64(GOLDEN_RATIO_64)
            hashes ^= hashes >> np.uint64(32)
        return (hashes.take(columns, axis=1) + zones) * np.uint64(GOLDEN_RATIO_64)

    def _numbered(self, keys: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
        return (keys & ~self._number_mask) | line_ids.astype(np.uint64)

    def _hits(self) -> Iterator[_Hits]:
        prefix_bits = len(self._entries).bit_length() + 3
        prefix_filter = np.zeros(1 << prefix_bits, bool)
        shift = np.uint64(64 - prefix_bits)
        prefix_filter[self._entries >> shift] = True
        for line_ids, characters in self._slices():
            keys = self._keys(characters, *self._probes)
            candidate_indices = np.flatnonzero(
                prefix_filter.take((keys >> shift).view(np.int64))
            )
            probes = distinct(
                self._numbered(
                    keys.take(candidate_indices),
                    line_ids[candidate_indices // keys.shape[1]],
                )
            )
            starts = np.searchsorted(self._entries, probes & ~self._number_mask)
            is_hit = (starts < len(self._entries)) & (
                self._entries.take(starts, mode="clip") < probes
            )
            probes, starts = probes[is_hit], starts[is_hit]
            sizes = np.searchsorted(self._entries, probes) - starts
            probe_line_ids = (probes & self._number_mask).astype(np.int64)
            order = np.argsort(probe_line_ids)
            yield _Hits(probe_line_ids[order], starts[order], sizes[order])

    def _candidates(
        self, hits: _Hits
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the pairs that pass the length and character histogram filters, with their edit limits.

        Pairs are sorted by the later line's id, then by histogram distance.
        """
        line_starts = np.flatnonzero(mark_run_starts(hits.numbers))
        batch_starts = line_starts[
            mark_run_starts(lengths_to_offsets(hits.sizes)[line_starts] // _SLICE_PAIRS)
        ]
        for line_ids, starts, sizes in (
            hits.where(slice(*bounds))
            for bounds in pairwise([*batch_starts, len(hits.numbers)])
        ):
            indexed_ids = (
                self._entries[concat_ranges(starts, sizes)] & self._number_mask
            ).astype(np.int64)
            pairs = distinct(
                np.repeat(line_ids, sizes) * len(self._lines) + indexed_ids
            )
            later_ids, earlier_ids = np.divmod(pairs, len(self._lines))
            edit_limits = np.minimum(self._edits[later_ids], self._edits[earlier_ids])
            # Histograms include padding, so an edit moves one character between bins. Overflow only lowers the distance.
            l1_distances = (
                np.abs(
                    (self._tallies[later_ids] - self._tallies[earlier_ids]).view(
                        np.int8
                    )
                )
                .view(np.uint8)
                .sum(axis=1)
            )
            is_candidate = (
                np.abs(self._lengths[later_ids] - self._lengths[earlier_ids])
                <= edit_limits
            ) & (l1_distances <= 2 * edit_limits)
            order = np.flatnonzero(is_candidate)[
                np.lexsort((l1_distances[is_candidate], later_ids[is_candidate]))
            ]
            yield later_ids[order], earlier_ids[order], edit_limits[order]

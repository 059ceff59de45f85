"""Word-pair seed index that finds candidate regions for every alignment reaching a score threshold.

Consider an alignment's matches in order. The first scores `MATCH`. Each later match adds `MATCH` if it is adjacent to
the previous one in both texts, one point less if either or both skip one word, and nothing for larger gaps. The total
is thus at most `MATCH` plus the scores of the word pairs, adjacent or one word apart, shared by the item and passage.

An item's most frequent pairs are assumed to match and are not indexed. Its other pairs are the seeds, which must
account for the rest of the score.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from pedalflow.llm.alignment import GAP, MATCH
from pedalflow.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    mark_run_starts,
)

_SLICE_HITS = 1 << 19


def _iter_word_pairs(
    words: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (hashes, end positions, scores) for the bigrams within each text, then for pairs that skip one word."""
    for skip in (0, 1):
        ends = concat_ranges(
            bounds[:-1] + skip + 1, np.maximum(np.diff(bounds) - skip - 1, 0)
        )
        hashes = (
            words[ends - skip - 1] * np.uint64(GOLDEN_RATIO_64) + words[ends]
        ) * np.uint64(GOLDEN_RATIO_64)
        yield hashes, ends, np.full(len(ends), MATCH + skip * GAP, np.int8)


class SeedIndex:
    """Seed index over items `words[bounds[i]:bounds[i + 1]]`, where a score of at least `thresholds[i]` is a leak.

    `uses` holds each word's corpus frequency. It only affects the number of false-positive candidates.
    """

    def __init__(
        self,
        words: np.ndarray,
        uses: np.ndarray,
        bounds: np.ndarray,
        thresholds: np.ndarray,
    ) -> None:
        self.words = words
        self.bounds = bounds
        self.thresholds = thresholds
        hashes, ends, scores = map(
            np.concatenate, zip(*_iter_word_pairs(words, bounds), strict=True)
        )
        items = find_segment_indices(bounds, ends)
        estimated_freqs = (uses[ends] + 1.0) * (uses[ends - 1 - (scores < MATCH)] + 1.0)
        order = np.lexsort((-estimated_freqs, items))
        hashes = hashes[order]
        ends = ends[order]
        scores = scores[order]
        items = items[order]

        prefix_sums = lengths_to_offsets(scores)
        is_assumed_match = (
            prefix_sums[1:] - prefix_sums[np.searchsorted(items, items)]
            <= (thresholds[items] - MATCH) // 2
        )
        self._needed = (
            thresholds
            - MATCH
            - np.bincount(
                items[is_assumed_match], scores[is_assumed_match], len(thresholds)
            )
        )
        # Each passage word beyond the item's length incurs a gap penalty, which bounds the alignment length.
        self._reach = np.diff(bounds) + (MATCH * np.diff(bounds) - thresholds) // -GAP

        seeds = np.flatnonzero(~is_assumed_match)
        seeds = seeds[np.argsort(hashes[seeds])]
        run_starts = np.flatnonzero(mark_run_starts(hashes[seeds]))
        self._hashes = hashes[seeds[run_starts]]
        self._runs = np.append(run_starts, len(seeds))
        self._items = items[seeds]
        self._ends = ends[seeds]
        self._gains = scores[seeds]
        prefix_bits = len(run_starts).bit_length() + 4
        self._present = np.zeros(1 << prefix_bits, bool)
        self._shift = np.uint64(64 - prefix_bits)
        self._present[self._hashes >> self._shift] = True

    def places(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate word ranges as (text, item, start, end). Every leak is fully contained in one of them."""
        positions, runs, scores = self._hits(words, bounds)
        run_lengths = np.diff(self._runs)[runs]
        batch_starts = np.flatnonzero(
            mark_run_starts(lengths_to_offsets(run_lengths)[:-1] // _SLICE_HITS)
        )
        for start, stop in pairwise([*batch_starts, len(positions)]):
            batch = slice(
                start,
                np.searchsorted(positions, positions[stop - 1] + self._reach.max()),
            )
            seeds = concat_ranges(self._runs[runs[batch]], run_lengths[batch])
            hit_scores = np.minimum(
                np.repeat(scores[batch], run_lengths[batch]), self._gains[seeds]
            )
            yield from self._dense_places(
                seeds,
                np.repeat(positions[batch], run_lengths[batch]),
                hit_scores,
                bounds,
            )

    def _hits(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, seed run index and score of each word pair that matches a seed, sorted by position."""
        hits = []
        for hashes, ends, scores in _iter_word_pairs(words, bounds):
            candidates = np.flatnonzero(self._present[hashes >> self._shift])
            runs = np.searchsorted(self._hashes, hashes[candidates])
            is_match = self._hashes.take(runs, mode="clip") == hashes[candidates]
            hits.append(
                (
                    ends[candidates[is_match]],
                    runs[is_match],
                    scores[candidates[is_match]],
                )
            )
        positions, runs, scores = map(np.concatenate, zip(*hits, strict=True))
        order = np.argsort(positions, kind="stable")
        return positions[order], runs[order], scores[order]

    def _dense_places(
        self,
        seeds: np.ndarray,
        positions: np.ndarray,
        scores: np.ndarray,
        bounds: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the ranges where an item's seed hits reach its required score within its maximum alignment length."""
        keys = self._items[seeds] * bounds[-1] + positions
        order = np.argsort(keys)
        texts = find_segment_indices(bounds, positions)[order]
        keys = keys[order]
        seeds = seeds[order]
        positions = positions[order]
        scores = scores[order]
        items = self._items[seeds]
        prefix_sums = lengths_to_offsets(scores)
        ends = np.minimum(positions + self._reach[items], bounds[texts + 1])
        stops = np.searchsorted(keys, keys + ends - positions)
        candidates = np.flatnonzero(
            prefix_sums[stops] - prefix_sums[:-1] >= self._needed[items]
        )

        is_range_start = candidates >= np.append(0, stops[candidates])[:-1]
        for first, last in zip(
            candidates[is_range_start],
            candidates[np.roll(is_range_start, -1)],
            strict=True,
        ):
            item = items[first]
            text = texts[first]
            hits = slice(first, stops[last])
            # Count each item word at most once, even if the text repeats its pairs.
            best_scores = np.zeros(
                self.bounds[item + 1] - self.bounds[item], scores.dtype
            )
            np.maximum.at(
                best_scores, self._ends[seeds[hits]] - self.bounds[item], scores[hits]
            )
            if best_scores.sum() >= self._needed[item]:
                yield text, item, max(
                    positions[first] - self._reach[item], bounds[text]
                ), ends[last]

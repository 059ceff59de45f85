"""Recompression of a word sequence to select an anchor symbol for each sliding window.

Following Jeż, "Recompression: a Simple and Powerful Technique for Word Equations" (2016), each level merges
maximal runs of a symbol, then adjacent left-right pairs, into new symbols. A new symbol is identified by a hash of
the symbols it replaces, and one hash bit classifies it as left or right. Symbols are therefore consistent across
tasks without a shared dictionary, and equal substrings get equal symbols except near their boundaries.

Each symbol tracks its context: the range of words that determines it. Symbols whose context lies inside a window
are the same wherever that window occurs, so the longest one can serve as the window's anchor.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from pedalflow.llm.arrays import GOLDEN_RATIO_64, mark_run_starts, mix64

# Symbols of this many words rarely match by chance. Capping the ranked length keeps anchors stable across windows.
SPECIFIC_WORDS = 8
# An anchor depends only on its window, so text of any length can be processed in overlapping chunks.
WINDOWS_PER_CHUNK = 1 << 15


class Symbols(NamedTuple):
    """The symbol sequence at one level, as parallel arrays of hashes, lengths in words, and context bounds."""

    names: np.ndarray
    lengths: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def subset(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def compute_window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of each sliding window of `width` word hashes. Equal windows always have equal anchors."""
    starts = range(0, len(words) - width + 1, WINDOWS_PER_CHUNK)
    anchors = (
        _compute_chunk_anchors(
            words[start : start + WINDOWS_PER_CHUNK + width - 1], width
        )
        for start in starts
    )
    return np.concatenate([np.zeros(0, np.uint64), *anchors])


def _compute_chunk_anchors(words: np.ndarray, width: int) -> np.ndarray:
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones_like(positions), positions, positions + 1)
    selector = _AnchorSelector(len(words), width)
    selector.offer(symbols)
    for level in count():
        if (symbols.context_ends - symbols.context_starts).min() > width:
            break
        symbols, merged_idx = _merge_runs(symbols, len(words))
        selector.offer(symbols.subset(merged_idx))
        symbols, merged_idx = _merge_pairs(symbols, len(words), level)
        selector.offer(symbols.subset(merged_idx))
    return selector.anchors()


def _merge_runs(symbols: Symbols, n_words: int) -> tuple[Symbols, np.ndarray]:
    """Merge each run into one symbol. Its context includes both neighbours, since they delimit the run."""
    starts = np.flatnonzero(mark_run_starts(symbols.names))
    run_lengths = np.diff(starts, append=len(symbols.names))
    merged_idx = np.flatnonzero(run_lengths > 1)
    hashes = symbols.names[starts]
    hashes[merged_idx] = mix64(
        hashes[merged_idx] + mix64(run_lengths[merged_idx].astype(np.uint64))
    )
    lengths = symbols.lengths[starts] * run_lengths.astype(np.int32)
    return (
        Symbols(
            hashes,
            lengths,
            *_merge_contexts(symbols, starts - 1, starts + run_lengths, n_words)
        ),
        merged_idx,
    )


def _merge_pairs(
    symbols: Symbols, n_words: int, level: int
) -> tuple[Symbols, np.ndarray]:
    """Merge each left-right pair. A left symbol depends on the next symbol, and a right symbol on the previous one."""
    is_left = (symbols.names & np.uint64(1 << (level % 64))) > 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    merged_idx = np.flatnonzero(is_pair_start[starts])
    hashes = symbols.names[starts]
    lengths = symbols.lengths[starts]
    right_idx = starts[merged_idx] + 1
    hashes[merged_idx] = mix64(
        hashes[merged_idx] * np.uint64(GOLDEN_RATIO_64) + symbols.names[right_idx]
    )
    lengths[merged_idx] += symbols.lengths[right_idx]
    context_last_idx = starts + is_left[starts]
    return (
        Symbols(
            hashes,
            lengths,
            *_merge_contexts(symbols, context_last_idx - 1, context_last_idx, n_words)
        ),
        merged_idx,
    )


def _merge_contexts(
    symbols: Symbols, first_idx: np.ndarray, last_idx: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined context of each symbol range. Out-of-bounds ranges get a context that fits no window."""
    starts = np.append(symbols.context_starts, np.int32(-1))
    ends = np.append(symbols.context_ends, np.int32(n_words + 1))
    return starts[first_idx], ends[last_idx]


class _AnchorSelector:
    """Selects the longest candidate symbol for each window, breaking ties by hash.

    Uses a reverse sparse table. Each symbol is a candidate for a range of windows and is recorded in the two
    power-of-two blocks covering that range. Block maxima are pushed down last. Windows are indexed by end offset.
    """

    def __init__(self, n_words: int, width: int) -> None:
        self._n_words, self._width = n_words, width
        self._blocks = np.zeros((width.bit_length(), n_words + width + 1), np.uint64)

    def offer(self, symbols: Symbols) -> None:
        candidates = symbols.subset(
            np.flatnonzero(symbols.context_ends - symbols.context_starts <= self._width)
        )
        lengths = np.minimum(candidates.lengths, SPECIFIC_WORDS).astype(np.uint64)
        priorities = (lengths << np.uint64(56)) | (candidates.names >> np.uint64(8))
        starts = candidates.context_ends
        stops = candidates.context_starts + self._width + 1
        levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
        row_offsets = levels * self._blocks.shape[1]
        np.maximum.at(self._blocks.reshape(-1), row_offsets + starts, priorities)
        np.maximum.at(
            self._blocks.reshape(-1), row_offsets + stops - (1 << levels), priorities
        )

    def anchors(self) -> np.ndarray:
        for level in range(len(self._blocks) - 1, 0, -1):
            parents = self._blocks[level]
            children = self._blocks[level - 1]
            child_size = 1 << (level - 1)
            np.maximum(children, parents, out=children)
            np.maximum(
                children[child_size:], parents[:-child_size], out=children[child_size:]
            )
        return self._blocks[0, self._width : self._n_words + 1].copy()

"""Join keys for a partition-based edit-distance join.

Based on Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (2011). If a line is
split into k + 1 segments, any k edits leave at least one unchanged. Each line is therefore indexed by its segments,
and probes the indexes for lengths up to its own using only the substrings that could match an unchanged segment.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

_CHARACTER_BYTES = 4


@dataclass(frozen=True)
class EditTolerance:
    """Edit-distance threshold: one edit per `characters_per_edit` of the shorter line, capped at `max_edits` if set.

    Short lines must therefore match exactly, since any two of them are only a few edits apart.
    """

    max_edits: int = sys.maxsize
    characters_per_edit: int = 20

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.characters_per_edit < 2:
            raise ValueError(
                "max_edits must be at least 0 and characters_per_edit at least 2."
            )

    def edits(self, shorter_length: int) -> int:
        """Return the maximum edit distance allowed between two lines, given the length of the shorter one."""
        return min(self.max_edits, shorter_length // self.characters_per_edit)


class SegmentKeyGenerator:
    """Generates join keys. Two lines within the tolerance always share a key that is an index key for one of them.

    Lines are split evenly unless `cuts[k]` gives the split points for a line that allows k edits.
    """

    def __init__(
        self, tolerance: EditTolerance, cuts: Sequence[Sequence[int]] = ()
    ) -> None:
        self._tolerance = tolerance
        self._cuts = cuts
        self._plans: dict[int, tuple[list[tuple[slice, int]], list[bool]]] = {}

    def __call__(self, line: str) -> tuple[list[int], list[bool]]:
        """Return the line's unsigned 64-bit keys, and flags that distinguish index keys from probe-only keys."""
        if len(line) not in self._plans:
            self._plans[len(line)] = self._plan(len(line))
        substrings, is_indexed = self._plans[len(line)]
        encoded = line.encode("utf-32-le")
        return [
            xxhash.xxh3_64_intdigest(encoded[byte_range], index_id)
            for byte_range, index_id in substrings
        ], is_indexed

    def _plan(self, length: int) -> tuple[list[tuple[slice, int]], list[bool]]:
        """Return the (byte range, index id) probes for a line of this length, and flags marking its own segments."""
        substrings, is_indexed = [], []
        for length_diff in range(self._tolerance.edits(length) + 1):
            shorter_length = length - length_diff
            edits = self._tolerance.edits(shorter_length)
            if edits < max(length_diff, 1):
                continue
            for segment, (start, end) in enumerate(
                pairwise(self._bounds(shorter_length, edits))
            ):
                # At least one unchanged segment has at most `segment` edits before it and `edits - segment` after it.
                edits_after = edits - segment
                for shift in range(
                    max(-segment, length_diff - edits_after),
                    min(segment, length_diff + edits_after) + 1,
                ):
                    byte_range = slice(
                        (start + shift) * _CHARACTER_BYTES,
                        (end + shift) * _CHARACTER_BYTES,
                    )
                    substrings.append((byte_range, (shorter_length << 32) + segment))
                    is_indexed.append(length_diff == shift == 0)
        return substrings, is_indexed

    def _bounds(self, length: int, edits: int) -> list[int]:
        """Return the segment boundaries, ensuring that no segment is empty."""
        bounds = [0]
        for segment in range(edits):
            target_cut = (
                self._cuts[edits][segment]
                if self._cuts
                else length * (segment + 1) // (edits + 1)
            )
            bounds.append(
                min(max(target_cut, bounds[-1] + 1), length - (edits - segment))
            )
        return [*bounds, length]


def choose_balanced_cuts(lines: Sequence[str], max_edits: int) -> list[list[int]]:
    """For each edit count, choose split points that spread the lines' character mismatches evenly across segments."""
    min_length = min(map(len, lines))
    code_points = (
        np.frombuffer(line[:min_length].encode("utf-32-le"), "<u4") for line in lines
    )
    cumulative_diffs = np.cumsum(
        sum((a != b for a, b in pairwise(code_points)), np.zeros(min_length))
    )
    quantiles = (
        np.arange(1, edits + 1) / (edits + 1) for edits in range(max_edits + 1)
    )
    return [
        (np.searchsorted(cumulative_diffs, cumulative_diffs[-1] * q) + 1).tolist()
        for q in quantiles
    ]

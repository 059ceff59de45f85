"""Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best local alignment score and its half-open span [start, end) in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment of the item and the passage, using memory linear in the passage length.

    Each cell is packed as `score * scale + start`, so taking the maximum also tracks the start without a traceback.
    Gaps within a row are computed with a cumulative maximum, so the only loop is over the item's words.
    """
    scale = len(passage) + 1
    zero_score_row = np.arange(scale)
    gap_penalties = zero_score_row * (-GAP * scale)
    row = column_max = zero_score_row
    for word in item:
        cells = np.maximum(row + GAP * scale, zero_score_row)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells + gap_penalties) - gap_penalties
        column_max = np.maximum(column_max, row)
    end = int((column_max // scale).argmax())
    return Alignment(*divmod(int(column_max[end]), scale), end)

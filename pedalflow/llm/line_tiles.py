"""Shared helpers for the two long-line joins: segment index and probe positions, and tile partitioning."""

from collections.abc import Callable
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import concat_ranges
from pedalflow.llm.segments import EditTolerance
from pedalflow.sources.scratch import keeps_only_result, shuffles_freed

COPIES_PER_ROUND = 1.75
MIN_CHARACTERS_PER_ROUND = 1 << 29


def band_ratio(tolerance: EditTolerance) -> float:
    """Return the length ratio between consecutive bands. Each band spans twice the edit tolerance."""
    return 1 + 2 / tolerance.characters_per_edit


class Segments(NamedTuple):
    """Segment layout for lines of similar length: each line is split into `edits + 1` segments of equal `width`.

    `own` and `probes` hold the character offsets used for indexing and lookup, respectively, with each offset's zone.
    A zone is a run of consecutive segments. Zones grow with the distance their segments can shift, so each character
    is probed about once.
    """

    edits: np.ndarray
    width: int
    own: tuple[np.ndarray, np.ndarray]
    probes: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(
        cls, lengths: np.ndarray, max_probe_length: int, tolerance: EditTolerance
    ) -> "Segments":
        """Build the segment layout for indexing lines of the given lengths."""
        edits = np.minimum(
            lengths // tolerance.characters_per_edit, tolerance.max_edits
        )
        width = int((lengths // (edits + 1)).min())
        segment_ids = np.arange(edits.max() + 1)
        zone_starts = [0]
        while zone_starts[-1] < len(segment_ids):
            zone_starts.append(
                min(zone_starts[-1] + 1 + zone_starts[-1] // 8, len(segment_ids))
            )
        bounds = np.array(zone_starts)
        zones = np.arange(len(zone_starts) - 1, dtype=np.uint64)
        # At least one unedited segment is preceded by no more edits than segments, which bounds its shift.
        probe_starts = bounds[:-1] * (width - 1)
        probe_counts = (
            np.minimum((bounds[1:] - 1) * (width + 1), max_probe_length - width)
            + 1
            - probe_starts
        )
        index_positions = segment_ids * width, np.repeat(zones, np.diff(bounds))
        return cls(
            edits,
            width,
            index_positions,
            (concat_ranges(probe_starts, probe_counts), np.repeat(zones, probe_counts)),
        )

    def held_by(self, line_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the `own` offsets at which each given line is indexed."""
        return self.own[0] <= self.edits[line_ids, None] * self.width


def process_tiles_in_rounds(
    df: DataFrame,
    tiles: int,
    dealt: int,
    stored: int,
    job: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `job` in rounds, with one partition per `tile`, and union the results.

    `dealt` is the character count of `df` after replication, and `stored` is that of the source table. Each round
    shuffles about `COPIES_PER_ROUND` times the source size and frees its shuffle files before the next, so disk usage
    stays proportional to the source table. Tiles are renumbered in each round.
    """
    n_rounds = max(
        min(
            ceil(dealt / max(COPIES_PER_ROUND * stored, MIN_CHARACTERS_PER_ROUND)),
            tiles,
        ),
        1,
    )
    n_partitions = max(ceil(tiles / n_rounds), 1)
    local_tile_id = (F.col("tile") / n_rounds).cast("int")
    round_dfs = (
        df.where(F.col("tile") % n_rounds == round_id).withColumn("tile", local_tile_id)
        for round_id in range(n_rounds)
    )
    with shuffles_freed(df.sparkSession):
        results = [
            keeps_only_result(job)(round_df.repartitionById(n_partitions, "tile"))
            for round_df in round_dfs
        ]
    return reduce(DataFrame.union, results)

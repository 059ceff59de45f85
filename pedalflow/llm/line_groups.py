"""Verify near-duplicate candidates within groups of lines that share a join key, with skew handling.

Skew occurs when many lines follow one template, such as "Posted by ... on ...", and therefore share a whole
segment. Any partition into k + 1 segments finds all matches, so a skewed group is re-segmented at the positions
where its lines differ. Groups that are still too large are split into blocks, which tasks compare pairwise.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.corpus import DOC_KEY
from pedalflow.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketch,
    within_edit_distance,
)
from pedalflow.llm.segments import (
    SegmentKeyGenerator,
    EditTolerance,
    choose_balanced_cuts,
)
from pedalflow.sources.scratch import materialize

LINES_PER_BLOCK = 1024
LINE_KEY = [*DOC_KEY, "line_no"]
LINE_KEY_SCHEMA = "rank long, variant long, line_no int"


def get_candidate_group_sizes(members_df: DataFrame, *keys: str) -> DataFrame:
    """Return the `size` of each candidate group: one with multiple lines, at least one of which is `indexed`."""
    groups_df = members_df.groupBy(*keys).agg(
        F.count("*").alias("size"), F.bool_or("indexed").alias("has_segment")
    )
    return materialize(groups_df.where("has_segment AND size > 1").drop("has_segment"))


def has_skewed_groups(groups_df: DataFrame) -> bool:
    """Return whether any group's `size` is too large for a single task."""
    return not groups_df.where(F.col("size") > LINES_PER_BLOCK).isEmpty()


def split_skewed_groups(members_df: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Split each skewed group of (*LINE_KEY, key, size, line) rows into subgroups that preserve all matches.

    Split points are chosen from a one-block sample, which affects only how well the group splits, not correctness.
    A group is left unchanged if splitting would not reduce the number of comparisons.
    """
    members_df = materialize(members_df)
    skewed_df = members_df.where(F.col("size") > LINES_PER_BLOCK)
    cuts_df = (
        _with_blocks(skewed_df)
        .where("block = 0")
        .groupBy("key")
        .applyInArrow(
            lambda block: _compute_block_cuts(block, tolerance),
            "key long, cuts array<array<int>>",
        )
    )
    subgroups_df = materialize(
        skewed_df.join(cuts_df, "key")
        .select(*LINE_KEY, "key", "line", "cuts")
        .mapInArrow(
            partial(_rekey_batches, tolerance=tolerance),
            f"{LINE_KEY_SCHEMA}, key long, part array<long>, indexed array<boolean>",
        )
        .select(*LINE_KEY, "key", F.inline(F.arrays_zip("part", "indexed")))
    )
    subgroup_sizes_df = get_candidate_group_sizes(subgroups_df, "key", "part")
    comparisons_df = subgroup_sizes_df.groupBy("key").agg(
        F.sum(F.pow("size", 2)).alias("comparisons")
    )
    keys_to_split_df = materialize(
        skewed_df.select("key", "size")
        .distinct()
        .join(subgroups_df.select("key").distinct(), "key")
        .join(comparisons_df, "key", "left")
        .where("coalesce(comparisons, 0) < pow(size, 2)")
        .select("key")
    )
    rekeyed_df = (
        subgroups_df.join(
            subgroup_sizes_df.join(keys_to_split_df, "key"), ["key", "part"]
        )
        .join(
            skewed_df.drop("size").dropDuplicates([*LINE_KEY, "key"]),
            [*LINE_KEY, "key"],
        )
        .withColumn("key", F.xxhash64("key", "part"))
    )
    return members_df.join(keys_to_split_df, "key", "anti").unionByName(
        rekeyed_df.select(members_df.columns)
    )


def later_copies(members_df: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the `LINE_KEY` of each line within the edit tolerance of an earlier line in its group.

    Expects (*LINE_KEY, key, size, line) rows.
    """
    tile_id = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return (
        _with_blocks(members_df)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(tile_id.alias("tile"), *LINE_KEY, "line")
        .repartition("tile")
        .sortWithinPartitions("tile", *LINE_KEY)
        .mapInArrow(partial(_verify_batches, tolerance=tolerance), LINE_KEY_SCHEMA)
    )


def _with_blocks(members_df: DataFrame) -> DataFrame:
    n_blocks = F.ceil(F.col("size") / LINES_PER_BLOCK)
    return members_df.withColumns(
        {"blocks": n_blocks, "block": F.pmod(F.xxhash64(*LINE_KEY), n_blocks)}
    )


def _compute_block_cuts(block: pa.Table, tolerance: EditTolerance) -> pa.Table:
    cuts = choose_balanced_cuts(block["line"].to_pylist(), tolerance.max_edits)
    return pa.table(
        {
            "key": block["key"][:1],
            "cuts": pa.array([cuts], pa.list_(pa.list_(pa.int32()))),
        }
    )


def _rekey_batches(
    batches: Iterator[pa.RecordBatch], tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    get_key_generator = lru_cache(partial(SegmentKeyGenerator, tolerance))
    for batch in batches:
        rows = zip(batch["line"], batch["cuts"].to_pylist(), strict=True)
        keys_and_flags = [
            get_key_generator(tuple(map(tuple, cuts)))(line.as_py())
            for line, cuts in rows
        ]
        subkeys = pa.array(
            [keys for keys, _ in keys_and_flags], pa.list_(pa.uint64())
        ).cast(pa.list_(pa.int64()), safe=False)
        indexed = pa.array([flags for _, flags in keys_and_flags], pa.list_(pa.bool_()))
        yield batch.drop_columns(["line", "cuts"]).append_column(
            "part", subkeys
        ).append_column("indexed", indexed)


def _verify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    tiles = (
        {row[1:-1]: row[-1] for row in tile_rows}
        for _, tile_rows in groupby(rows, itemgetter(0))
    )
    line_keys = chain.from_iterable(
        _find_matched_line_keys(tile, tolerance) for tile in tiles
    )
    while chunk := list(islice(line_keys, 10_000)):
        ranks, variants, line_numbers = np.array(chunk, np.int64).T
        yield pa.record_batch(
            {
                "rank": ranks,
                "variant": variants,
                "line_no": line_numbers.astype(np.int32),
            }
        )


def _find_matched_line_keys(
    tile: dict[tuple, str], tolerance: EditTolerance
) -> Iterator[tuple]:
    """Yield the key of each near-duplicate of an earlier line in the tile, short-circuiting on its first match."""
    lines = list(tile.values())
    sketches = np.array([bigram_sketch(line) for line in lines], np.uint64)
    for index, (line_key, line) in enumerate(islice(tile.items(), 1, None), 1):
        hamming_distances = np.bitwise_count(sketches[:index] ^ sketches[index])
        candidates = (
            lines[i]
            for i in np.flatnonzero(
                hamming_distances <= SKETCH_BITS_PER_EDIT * tolerance.max_edits
            )
        )
        if any(
            within_edit_distance(
                line, other, tolerance.edits(min(len(line), len(other)))
            )
            for other in candidates
        ):
            yield line_key

"""Test that long-line matching is exact and its disk usage is proportional to the input. All text is synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalflow.llm import line_outlines, line_tiles, lines, long_lines
from pedalflow.llm.edit_distance import pairs_within_edit_distance, within_edit_distance
from pedalflow.sources.scratch import SHUFFLE_CLEANUP_SETTING
from tests.llm.support import count_rows_by_value, make_documents_df, generate_prose
from tests.llm.test_lines import apply_random_edits, levenshtein
from tests.support import get_shuffle_file_sizes


def count_removed_lines(spark, rows):
    return count_rows_by_value(
        lines.deduplicate_lines(make_documents_df(spark, list(enumerate(rows)))),
        "doc_id",
        "n_removed",
    )


@pytest.mark.parametrize(("longest", "pairs"), [(6, 1500), (40, 600), (300, 30)])
def test_batched_edit_distance_matches_levenshtein(longest, pairs):
    rng = Random(longest)
    a = np.array(
        [
            "".join(rng.choices("ab \0é", k=rng.randrange(longest)))
            for _ in range(pairs)
        ],
        object,
    )
    b = np.array(
        [apply_random_edits(rng, line, rng.randrange(longest // 3 + 4)) for line in a],
        object,
    )
    distances = np.array(list(map(levenshtein, a, b)))
    for limits in (distances, np.maximum(distances - 1, 0), distances + 3):
        assert (
            pairs_within_edit_distance(a, b, limits).tolist()
            == (distances <= limits).tolist()
        )
        unbatched = [
            pairs_within_edit_distance(a[n : n + 1], b[n : n + 1], limits[n : n + 1])[0]
            for n in range(pairs)
        ]
        assert unbatched == (distances <= limits).tolist()


def test_dissimilar_lines_are_not_shuffled_to_block_pairs(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "CHARACTERS_PER_BLOCK", 50_000)
    rng = Random(5)
    shuffled_counts = []
    dataframe_cls = type(spark.range(0))
    rows = [rng.randbytes(100).hex() for _ in range(2000)]
    rows += [apply_random_edits(rng, line, 6) for line in rows[:20]]

    def spy_repartition(
        tiles_df, *args, original_repartition=dataframe_cls.repartitionById
    ):
        shuffled_counts.append(tiles_df.count() if "line" in tiles_df.columns else 0)
        return original_repartition(tiles_df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionById", spy_repartition)
    assert count_removed_lines(spark, rows) == Counter(
        (n, n >= 2000) for n in range(len(rows))
    )
    assert 40 <= sum(shuffled_counts) < 200


@pytest.mark.parametrize("crowd", [3, line_outlines.CROWD])
def test_finds_all_matches_with_small_indexes_rounds_and_split_candidate_groups(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(line_outlines, "CHARACTERS_PER_INDEX", 8000)
    monkeypatch.setattr(line_outlines, "CROWD", crowd)
    monkeypatch.setattr(line_tiles, "MIN_CHARACTERS_PER_ROUND", 1)
    monkeypatch.setattr(line_tiles, "COPIES_PER_ROUND", 1)
    monkeypatch.setattr(long_lines, "ENTRIES_PER_LINE", 20)
    monkeypatch.setattr(long_lines, "ENTRIES_PER_SHARE", 2000)
    rng, rows = Random(6), []
    for seed in range(40):
        line = generate_prose(seed, 15 + seed // 2)
        rows += [
            apply_random_edits(rng, line, rng.randrange(len(line) // 14))
            for _ in range(3)
        ]
    rows += [
        apply_random_edits(rng, generate_prose(99, 60)[:200], rng.randint(5, 10))
        for _ in range(100)
    ]
    rng.shuffle(rows)
    expected = [
        any(within_edit_distance(a, b, min(len(a), len(b)) // 20) for b in rows[:i])
        for i, a in enumerate(rows)
    ]
    assert count_removed_lines(spark, rows) == Counter(enumerate(expected))


def test_each_round_limits_tile_count_and_cleans_up_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(line_tiles, "MIN_CHARACTERS_PER_ROUND", 1)
    initial_files = get_shuffle_file_sizes(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    new_files_per_round = []

    def record_round(tiles_df):
        new_files_per_round.append(
            get_shuffle_file_sizes(spark).keys() - initial_files.keys()
        )
        return tiles_df.select(
            "name",
            F.lit(len(new_files_per_round)).alias("round"),
            F.spark_partition_id().alias("task"),
        )

    input_df = spark.range(600).selectExpr("id % 6 AS tile", "id % 6 AS name")
    assignments = count_rows_by_value(
        line_tiles.process_tiles_in_rounds(
            input_df, tiles=6, dealt=600, stored=120, job=record_round
        )
    )
    assert assignments == {(tile, tile % 3 + 1, tile // 3): 100 for tile in range(6)}
    assert (
        new_files_per_round == [set()] * 3
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )

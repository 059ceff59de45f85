"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from pedalflow.llm import queries
from pedalflow.llm.arrays import mark_run_starts, mix64
from pedalflow.llm.recompression import compute_window_anchors
from pedalflow.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    count_rows_by_value,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_stored_rows,
    words,
)


def compute_reference_deduplication(rows, width):
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, tokens in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(tokens) - width + 1):
            min_rank_by_window.setdefault(" ".join(tokens[start : start + width]), rank)
    for doc_id, rank, tokens in docs:
        masked_tokens = list(tokens)
        for start in range(len(tokens) - width + 1):
            if min_rank_by_window[" ".join(tokens[start : start + width])] < rank:
                masked_tokens[start : start + width] = [None] * width
        yield doc_id, len(tokens), masked_tokens.count(None), " ".join(
            filter(None, masked_tokens)
        )


def assert_deduplication_matches_reference(spark, rows, width):
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows), width)
    assert count_rows_by_value(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text"
    ) == Counter(compute_reference_deduplication(rows, width))


@pytest.mark.parametrize(
    ("alphabet", "width"), [(1, 50), (2, 8), (2, 50), (3, 20), (1000, 1), (1000, 50)]
)
def test_identical_windows_have_same_anchor_regardless_of_context(alphabet, width):
    rng = np.random.default_rng(alphabet)
    shared_tokens = np.repeat(
        rng.integers(alphabet, size=120), rng.choice([1, 1, 1, 2, 9], 120)
    )
    segment_pairs = (
        (shared_tokens[rng.integers(60) :][:150], rng.integers(alphabet, size=9))
        for _ in range(60)
    )
    segments = [
        segment for copy_and_noise in segment_pairs for segment in copy_and_noise
    ]
    sequence = np.concatenate(segments[:-1])
    anchor_by_window = {}
    for start, anchor in enumerate(
        compute_window_anchors(mix64(sequence.astype(np.uint64) + 1), width)
    ):
        assert (
            anchor_by_window.setdefault(
                sequence[start : start + width].tobytes(), anchor
            )
            == anchor
        )


def test_anchors_are_sparse_relative_to_windows():
    anchors = compute_window_anchors(mix64(np.arange(1, 100_000, dtype=np.uint64)), 50)
    assert mark_run_starts(anchors).sum() < len(anchors) / 8


@pytest.mark.parametrize("width", [1, 6, 13])
def test_deduplicates_texts_with_small_vocabulary(spark, width):
    rng = Random(width)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("aaab", k=rng.randrange(70))))
        for _ in range(90)
    ]
    assert_deduplication_matches_reference(spark, rows, width)


def test_handles_edge_cases_and_empty_input(spark):
    duplicate_rows = [
        (50, "same " * 60),
        (51, "tock tick " * 30),
        (52, generate_prose(21, 80)),
    ]
    duplicate_rows += [(53, generate_prose(20, 30_000)), (None, generate_prose(23, 70))]
    assert_deduplication_matches_reference(
        spark, make_edge_case_rows() + duplicate_rows, 50
    )
    assert_deduplication_matches_reference(spark, [], 50)


def test_default_minimum_match_length_is_fifty_words(spark):
    rows = [
        (1, generate_prose(1, 200)),
        (2, f"a b {generate_prose(1, 50)} c"),
        (3, f"a {generate_prose(1, 49)} d"),
    ]
    removed_spans = {
        row.doc_id: row.removed
        for row in remove_repeated_passages(make_documents_df(spark, rows)).collect()
    }
    assert removed_spans == {1: [], 2: [(2, 52)], 3: []}


def test_corpus_deduplication_matches_reference(spark, corpus):
    reference_rows = compute_reference_deduplication(
        read_stored_rows(corpus, "documents", "doc_id", "text"), 50
    )
    expected = Counter(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_rows
    )
    assert count_rows_by_value(queries.repeated_passages(spark, corpus)) == expected

"""Test benchmark leak detection against brute-force alignment of every document with every item."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalflow.llm import decontamination, queries, seeds
from pedalflow.llm.alignment import align
from pedalflow.llm.decontamination import decontaminate, find_leaks
from pedalflow.sources.tables import small_table
from tests.llm.support import (
    count_rows_by_value,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        small_table(spark, rows, "item_id long, text string")
    )


def compute_reference_score(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    row[-1] - 1,
                    prev_row[j + 1] - 1,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                )
            )
        best_score = max(best_score, *row)
    return best_score


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_score(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == compute_reference_score(item, passage)
        == compute_reference_score(item, passage[start:end])
    )


def test_edited_copy_scores_match_full_alignment(spark):
    rng = Random(1)
    items = [
        (item_id, generate_prose(100 + item_id, 20 + 10 * item_id))
        for item_id in range(4)
    ]

    def perturb_words(text, rate):
        edited = (
            w if rng.random() > rate else rng.choice(["", "zz", f"{w} zz"])
            for w in words(text)
        )
        return " ".join(edited)

    rows = [
        (
            n,
            f"{generate_prose(n, 60)} {perturb_words(items[n % 4][1], n % 7 / 20)} {generate_prose(n + 500, n)}",
        )
        for n in range(50)
    ]
    rows += [
        (50, generate_prose(50, 300)),
        (51, " ".join(words(items[3][1])[:8])),
        (52, " ".join(words(items[3][1])[::-1])),
    ]
    pairs = ((n, i, words(text), words(item)) for n, text in rows for i, item in items)
    scores = (
        (n, i, compute_reference_score(item, text), len(item))
        for n, i, text, item in pairs
    )
    expected = {
        (n, i, score)
        for n, i, score, n_words in scores
        if score >= 2 * min(0.45 * n_words, 13)
    }
    assert len(expected) > 45
    leaks_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert set(count_rows_by_value(leaks_df, "doc_id", "item_id", "score")) == expected


def test_long_item_leak_threshold_is_thirteen_words(spark):
    item = words(generate_prose(900, 200))
    rows = [
        (n_words, " ".join(["before", *item[50 : 50 + n_words], "after"]))
        for n_words in (12, 13)
    ]
    assert count_rows_by_value(
        find_leaks(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, [(1, " ".join(item))]),
        ),
        "doc_id",
    ) == {(13,): 1}


def test_detects_frequent_item_ignoring_case_and_punctuation(spark):
    item = generate_prose(900, 30)
    rows = [
        (n, f"{generate_prose(n, 5)} - {item.upper().replace(' ', ', ')}.")
        for n in range(200)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, item)])
    )
    assert count_rows_by_value(leaks_df, "similarity", "start", "end") == {
        (1.0, 5, 35): 200
    }


@pytest.mark.parametrize("sharing", [9, 60])
def test_reports_all_items_sharing_a_leaked_passage(spark, sharing):
    passage = generate_prose(900, 40)
    benchmark_df = make_benchmark_df(
        spark,
        [(n, f"{passage} {generate_prose(1000 + n, 20)}") for n in range(sharing)],
    )
    docs_df = make_documents_df(
        spark, [(1, f"{generate_prose(1, 50)} {passage}"), (2, generate_prose(2, 90))]
    )
    assert count_rows_by_value(
        find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "score"
    ) == {(1, n, 80): 1 for n in range(sharing)}


@pytest.mark.parametrize("shard_words", [50, 1000])
def test_detects_copies_without_shared_trigrams(spark, monkeypatch, shard_words):
    monkeypatch.setattr(decontamination, "ITEM_WORDS_PER_SHARD", shard_words)
    short_item = words(generate_prose(900, 24))
    long_item = words(generate_prose(901, 60))
    copies = [
        ["zz" if i % 3 == 2 else word for i, word in enumerate(short_item)],
        [f"{word} zz" for word in short_item],
        ["zz" if i % 2 else word for i, word in enumerate(long_item)],
        long_item[::2],
    ]
    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, copies))))
    leaks_df = find_leaks(
        docs_df,
        make_benchmark_df(spark, [(0, " ".join(short_item)), (1, " ".join(long_item))]),
    )
    assert set(count_rows_by_value(leaks_df, "doc_id", "item_id", "score")) == {
        (0, 0, 25),
        (1, 0, 25),
        (2, 1, 31),
        (3, 1, 31),
    }


def test_seed_index_finds_best_alignment_at_threshold(monkeypatch):
    monkeypatch.setattr(seeds, "_SLICE_HITS", 8)
    rng = np.random.default_rng(1)
    for _ in range(2000):
        vocabulary = rng.integers(0, 2**63, rng.integers(2, 25), np.uint64)
        item, text = (
            rng.choice(vocabulary, rng.integers(3, length_limit))
            for length_limit in (25, 120)
        )
        best_score = align(item, text).score
        if best_score >= 4:
            frequencies = rng.integers(0, 99, len(item))
            index = seeds.SeedIndex(
                item, frequencies, np.array([0, len(item)]), np.array([best_score])
            )
            candidates = index.places(text, np.array([0, len(text)]))
            assert (
                max(
                    align(item, text[start:end]).score
                    for _, _, start, end in candidates
                )
                == best_score
            )


def test_handles_edge_case_rows(spark):
    long_doc_suffix = " ".join(words(generate_prose(20, 60_000))[-40:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_prose(21, 30)),
        (5, generate_prose(23, 30)),
    ]
    items += [
        (6, long_doc_suffix),
        (7, long_doc_suffix),
        *[(8, generate_prose(25, 30))] * 2,
    ]
    docs_df = make_documents_df(spark, make_edge_case_rows())
    benchmark_df = make_benchmark_df(spark, items)
    assert count_rows_by_value(
        find_leaks(docs_df, benchmark_df), "doc_id", "item_id"
    ) == dict.fromkeys([(None, None), (30, 5), (20, 6), (20, 7), (31, 8)], 1)
    contaminated_texts = {
        generate_prose(20, 60_000),
        *(generate_prose(seed, 80) for seed in (21, 23, 25)),
    }
    clean_df = make_documents_df(
        spark,
        [row for row in make_edge_case_rows() if row[1] not in contaminated_texts],
    )
    assert count_rows_by_value(
        decontaminate(docs_df, benchmark_df)
    ) == count_rows_by_value(clean_df)
    assert count_rows_by_value(
        decontaminate(docs_df, benchmark_df.limit(0))
    ) == count_rows_by_value(docs_df)
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()


def test_detects_leaks_in_corpus(spark, corpus):
    items = read_stored_rows(corpus, "benchmark", "item_id", "text")
    docs = read_stored_rows(corpus, "documents", "doc_id", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    actual = set(
        count_rows_by_value(queries.benchmark_leaks(spark, corpus), "doc_id", "item_id")
    )
    assert exact_matches and exact_matches <= actual
    for doc_id, item_id in actual - exact_matches:
        item = words(dict(items)[item_id])
        assert compute_reference_score(item, words(dict(docs)[doc_id])) >= 0.8 * len(
            item
        )

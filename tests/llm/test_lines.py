"""Test line deduplication against brute-force pairwise edit distances."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalflow.llm import line_groups, lines, long_lines, queries
from pedalflow.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketch,
    within_edit_distance,
)
from pedalflow.llm.segments import SegmentKeyGenerator, EditTolerance
from tests.llm.support import (
    count_rows_by_value,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_stored_rows,
    words,
)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "\U0001f6b2"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_distance_and_sketch_are_consistent_with_levenshtein(a, b, limit):
    assert within_edit_distance(a, b, limit) == (levenshtein(a, b) <= limit)
    assert int(
        bigram_sketch(a) ^ bigram_sketch(b)
    ).bit_count() <= SKETCH_BITS_PER_EDIT * levenshtein(a, b)


@pytest.mark.parametrize(
    ("tolerance", "cuts"),
    [
        (EditTolerance(), ()),
        (EditTolerance(4, 2), ()),
        (EditTolerance(3, 7), ()),
        (EditTolerance(3, 7), ((), (99,), (0, 0), (1, 30, 31))),
    ],
)
def test_near_duplicate_lines_share_an_indexed_key(tolerance, cuts):
    rng = Random(1)
    generate_keys = SegmentKeyGenerator(tolerance, cuts)
    for seed in range(1500):
        line = generate_prose(seed, rng.randint(1, 10))
        shorter, longer = sorted(
            [line, apply_random_edits(rng, line, rng.randint(1, 4))], key=len
        )
        if 0 < levenshtein(shorter, longer) <= tolerance.edits(len(shorter)):
            assert {
                key
                for key, indexed in zip(*generate_keys(shorter), strict=True)
                if indexed
            } & set(generate_keys(longer)[0])


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(0), EditTolerance(3, 8)]
)
def test_removes_exactly_the_near_duplicates_of_earlier_lines(
    spark, monkeypatch, tolerance
):
    monkeypatch.setattr(line_groups, "LINES_PER_BLOCK", 4)
    monkeypatch.setattr(lines, "LINES_PER_SHARD", 30)
    rng = Random(2)
    originals = ["", " ", *(generate_prose(seed, seed) for seed in (1, 4, 5, 8, 9))]
    docs = [
        [
            apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
            for _ in range(4)
        ]
        for _ in range(40)
    ]
    seen, expected = [], Counter()
    for doc_id, doc_lines in enumerate(docs):
        retained_lines = []
        for line in doc_lines:
            candidates = (
                other
                for other in seen
                if abs(len(other) - len(line)) <= tolerance.max_edits
            )
            is_duplicate = any(
                levenshtein(line, other) <= tolerance.edits(min(len(line), len(other)))
                for other in candidates
            )
            retained_lines += [] if is_duplicate and words(line) else [line]
            seen += [line] if words(line) else []
        expected[
            doc_id, "\n".join(retained_lines), len(doc_lines) - len(retained_lines)
        ] += 1
    docs_df = make_documents_df(spark, list(enumerate(map("\n".join, docs))))
    assert (
        count_rows_by_value(
            lines.deduplicate_lines(docs_df, tolerance), "doc_id", "text", "n_removed"
        )
        == expected
    )


def test_long_line_matching_tolerates_replaced_word_and_one_edit_per_twenty_characters(
    spark,
):
    rows = [
        generate_prose(1, 30),
        generate_prose(1, 30).replace(words(generate_prose(1, 30))[9], "WORD", 1),
    ]
    expected = [0, 1]
    for length in (39, 40, 59, 60, 61, 79, 80, 199, 1000, 12_000):
        for extra_edits in (0, 1):
            substitution_base, insertion_base = (
                generate_prose(4 * length + 2 * extra_edits + n, length)[:length]
                for n in (0, 1)
            )
            n_edits = length // 20 + extra_edits
            edit_positions = {n * length // n_edits for n in range(n_edits)}
            rows += [
                substitution_base,
                "".join(
                    "#" if i in edit_positions else c
                    for i, c in enumerate(substitution_base)
                ),
            ]
            rows += ["#" * n_edits + insertion_base, insertion_base]
            expected += [0, 1 - extra_edits] * 2
    result_df = lines.deduplicate_lines(make_documents_df(spark, list(enumerate(rows))))
    assert count_rows_by_value(result_df, "doc_id", "n_removed") == Counter(
        enumerate(expected)
    )


@pytest.mark.parametrize("block", [1500, long_lines.CHARACTERS_PER_BLOCK])
def test_long_lines_match_across_bands_and_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(long_lines, "CHARACTERS_PER_BLOCK", block)
    rng, rows, expected = Random(4), [], []
    for seed in range(40):
        line = (
            generate_prose(seed, 10 + seed // 2) if seed % 20 else "ab " * (21 + seed)
        )
        variants = [
            apply_random_edits(rng, line, rng.randrange(len(line) // 14))
            for _ in range(7)
        ]
        rows += variants
        expected += [
            any(levenshtein(a, b) <= min(len(a), len(b)) // 20 for b in variants[:i])
            for i, a in enumerate(variants)
        ]
    result_df = lines.deduplicate_lines(make_documents_df(spark, list(enumerate(rows))))
    assert count_rows_by_value(result_df, "doc_id", "n_removed") == Counter(
        enumerate(expected)
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, comparison_counts = Random(3), []
    codes = [rng.randbytes(9).hex() for _ in range(6000)]
    templated_lines = [
        f"{generate_prose(1, 30)} {code} {generate_prose(2, 9)}" for code in codes
    ]
    near_duplicates = [
        apply_random_edits(rng, line, 2) for line in templated_lines[:200]
    ]

    def spy_later_copies(members_df, tolerance):
        comparison_counts.append(members_df.groupBy().sum("size").first()[0])
        return line_groups.later_copies(members_df, tolerance)

    monkeypatch.setattr(lines, "later_copies", spy_later_copies)
    result_df = lines.drop_duplicate_lines(
        make_documents_df(spark, list(enumerate(templated_lines + near_duplicates))),
        EditTolerance(2),
    )
    assert sorted(row.doc_id for row in result_df.select("doc_id").collect()) == list(
        range(len(codes))
    )
    assert comparison_counts[0] < 10 * len(codes)


def test_lines_match_across_partitions_on_shift_invariant_segment(spark):
    separator_dfs = [
        make_documents_df(spark, [(doc_id, f"{edge}{'-' * 70}{edge}")])
        for doc_id, edge in enumerate("+|")
    ]
    assert count_rows_by_value(
        lines.deduplicate_lines(separator_dfs[0].union(separator_dfs[1])),
        "doc_id",
        "n_removed",
    ) == {(0, 0): 1, (1, 1): 1}


def test_preserves_edge_case_rows_and_columns_and_drops_emptied_documents(spark):
    duplicate_rows = [
        (40, generate_prose(20, 60_000)[1:] + "!"),
        (41, f"one\n \n{generate_prose(41, 9)}\none"),
        (None, generate_prose(22, 80)),
    ]
    docs_df = make_documents_df(spark, make_edge_case_rows() + duplicate_rows)
    result_df = lines.drop_duplicate_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert count_rows_by_value(result_df) == count_rows_by_value(
        make_documents_df(
            spark, [*make_edge_case_rows(), (41, f" \n{generate_prose(41, 9)}")]
        )
    )
    assert lines.deduplicate_lines(make_documents_df(spark, [])).isEmpty()


def test_corpus_deduplication_matches_reference(spark, corpus):
    tolerance = EditTolerance()
    by_length = {}
    expected = {}
    char_counts = {}
    for doc_id, text in sorted(read_stored_rows(corpus, "documents", "doc_id", "text")):
        expected[doc_id] = []
        for line_number, line in enumerate(text.split("\n")):
            max_edits = tolerance.edits(len(line))
            char_counts[line] = np.bincount(
                [ord(character) % 128 for character in line], minlength=128
            )
            length_matches = (
                o
                for length in range(len(line) - max_edits, len(line) + max_edits + 1)
                for o in by_length.get(length, ())
            )
            candidates = (
                other
                for other in length_matches
                if np.abs(char_counts[line] - char_counts[other]).sum() <= 2 * max_edits
            )
            if words(line) and any(
                within_edit_distance(line, o, tolerance.edits(min(len(line), len(o))))
                for o in candidates
            ):
                expected[doc_id].append(line_number)
            by_length.setdefault(len(line), set()).add(line)
    assert (
        dict(
            queries.deduplicated_lines(spark, corpus)
            .select("doc_id", "removed")
            .collect()
        )
        == expected
    )

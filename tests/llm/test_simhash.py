"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from pedalflow.llm import queries, simhash
from pedalflow.sources.tables import small_table
from tests.llm.support import (
    ascii_lower,
    count_rows_by_value,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_stored_rows,
    words,
)


def compute_reference_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_reference_groups(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    doc_fingerprints = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if i is not None and other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (40, generate_prose(20, 60_000) + " more"),
        (None, generate_prose(22, 80).upper()),
    ]
    actual = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(compute_reference_groups(rows))
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_corpus_groups_match_reference(spark, corpus):
    expected = compute_reference_groups(
        read_stored_rows(corpus, "documents", "doc_id", "text")
    )
    assert count_rows_by_value(queries.near_duplicates(spark, corpus)) == Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_each_hamming_pair_once_with_skewed_buckets(spark, max_distance):
    rng = Random(max_distance)
    base_fingerprint = rng.getrandbits(64) | 1 << 63
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(bit_range, rng.randint(0, 4)))
        for bit_range in (range(32), range(32, 64), range(64))
        for _ in range(1500)
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    expected_indices = np.argwhere(
        np.triu(
            np.bitwise_count((signed[:, None] ^ signed).view(np.uint64))
            <= max_distance,
            1,
        )
    )
    pairs_df = simhash.find_hamming_pairs(
        small_table(spark, [(int(v),) for v in signed], "fingerprint long"),
        max_distance,
    )
    assert sorted(map(sorted, pairs_df.collect())) == sorted(
        map(sorted, signed[expected_indices].tolist())
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (generate_prose(seed, 90) for seed in range(3))
    rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (None, c),
        (8, ""),
        (9, None),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows_by_value(deduplicated_df, "doc_id", "text") == Counter(
        [(2, a.upper()), (7, b), (None, c), (8, "")]
    )

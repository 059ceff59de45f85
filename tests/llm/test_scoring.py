"""Tests for language model scoring against reference counts and on held-out text."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pedalflow.llm import byte_model, context_mixing
from pedalflow.llm.scoring import COMMON_WORD_BYTES, score_documents
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    words,
)


@pytest.fixture(scope="module")
def split(corpus):
    rows = read_stored_rows(corpus, "documents", "doc_id", "text")
    return rows[100:], [text for _, text in rows[:100]]


@pytest.fixture(scope="module")
def model(spark, split):
    return byte_model.train_byte_model(make_documents_df(spark, split[0]))


def bits_per_byte(model, texts):
    bits, n_bytes = byte_model.TextScorer(model)(pa.array(texts))
    return bits.sum() / n_bytes.sum()


def test_byte_ngrams_normalise_text_and_append_end_marker():
    (ngrams,), offsets = byte_model.extract_byte_ngrams(pa.array([" A\t b\n", "", "c"]))
    decoded = [int(ngram).to_bytes(6, "big").decode().lstrip("\n") for ngram in ngrams]
    assert (decoded, offsets.tolist()) == (
        ["a", "a ", "a b", "a b\n", "", "c", "c\n"],
        [0, 4, 5, 7],
    )


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b" the ", b"\n" * 5, b"zq\xff\x00j"):
        ngrams = np.arange(256, dtype=np.uint64) + np.uint64(
            int.from_bytes(context, "big") << 8
        )
        bits = context_mixing.gram_bits(model.tables.value, model.mixer, ngrams)
        assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_training_mixer_and_probability_map_reduces_held_out_loss(model, split):
    untrained = context_mixing.Mixer.untrained()
    weights_only = untrained._replace(weights=model.mixer.weights)
    losses = [
        bits_per_byte(model._replace(mixer=mixer), split[1])
        for mixer in (model.mixer, weights_only, untrained)
    ]
    assert losses[0] < losses[1] < losses[2] and losses[0] < 2.5
    shuffled = ["".join(Random(1).sample(text, len(text))) for text in split[1]]
    assert bits_per_byte(model, shuffled) > 2 * losses[0]


def test_scores_are_independent_of_order_and_batching(model, split):
    scorer = byte_model.TextScorer(model)
    batch_scores = scorer(pa.array(split[1]))[0]
    assert scorer(pa.array(split[1][::-1]))[0][::-1].tolist() == batch_scores.tolist()
    assert (
        byte_model.TextScorer(model)(pa.array(split[1][7:8]))[0][0] == batch_scores[7]
    )


@pytest.mark.parametrize("common_word_bytes", [0, 200, COMMON_WORD_BYTES])
def test_base_scores_match_reference_for_any_broadcast_size(spark, common_word_bytes):
    rows = make_edge_case_rows()
    training_rows = make_edge_case_rows()[::2] + [(7, "TWO two")]
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*words(ascii_lower(text)), None]
    )
    expected = Counter()
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*words(ascii_lower(text)), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        expected[
            doc_id,
            len(frequencies),
            np.count_nonzero(frequencies),
            counts.total(),
            round(score, 4),
        ] += 1
    actual = score_documents(
        make_documents_df(spark, rows),
        make_documents_df(spark, training_rows),
        common_word_bytes,
    ).collect()
    assert Counter((*row[:4], round(row.base_score, 4)) for row in actual) == expected
    assert all(-math.inf < row.score < 0 for row in actual)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "ab c")]), make_documents_df(spark, [])
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0)
    assert (row.score, row.bits_per_byte) == pytest.approx((5 * math.log10(1 / 256), 8))
    assert score_documents(
        make_documents_df(spark, []), make_documents_df(spark, [])
    ).isEmpty()

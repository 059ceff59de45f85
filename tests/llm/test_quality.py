"""Tests for the quality rules against reference metrics and labelled documents."""

from collections import Counter
from random import Random

from pedalflow.llm import quality, queries
from tests.llm.support import (
    count_rows_by_value,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_stored_rows,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(1, 49),
    "repetitive": f"{generate_prose(2, 30)} " * 2,
    "odd_word_length": "the of "
    + " ".join(generate_prose(seed, 5).replace(" ", "") for seed in range(60)),
    "symbol_heavy": generate_prose(3, 60).replace(" ", "# "),
    "repeated_lines": generate_prose(4, 200) + "\nmenu" * 5,
    "few_letters": " ".join(
        f"{word}{index:05}" for index, word in enumerate(words(generate_prose(5, 60)))
    ),
    "few_stop_words": generate_prose(6, 60).replace(" ", "x "),
    "shouting": generate_prose(7, 60).upper(),
    "abusive": generate_prose(8, 60) + " Stupid idiot!",
}


def compute_reference_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab<  \n", k=rng.randrange(80))) for _ in range(200)
    ]
    rows = [*make_edge_case_rows(), *enumerate(random_texts, 100)]
    assert count_rows_by_value(
        quality.evaluate_quality_rules(make_documents_df(spark, rows)), *BASE_COLUMNS
    ) == Counter(compute_reference_metrics(*row) for row in rows)


def test_each_rule_sets_its_own_bit_and_boundary_values_pass(spark):
    half_repeated = " ".join(
        [generate_prose(9, 25), generate_prose(10, 50), generate_prose(9, 25)]
    )
    rows = [
        (quality.RULE_BITS[rule], text) for rule, text in LOW_QUALITY_TEXTS.items()
    ] + [(0, generate_prose(1, 50)), (0, half_repeated)]
    assert all(
        row.failures == row.doc_id
        for row in quality.evaluate_quality_rules(
            make_documents_df(spark, rows)
        ).collect()
    )


def test_policy_comparison_and_ablations_need_only_rule_results(spark):
    rows = [
        (1, generate_prose(1, 60)),
        (2, generate_prose(2, 10)),
        (3, generate_prose(3, 10).upper()),
        (4, generate_prose(4, 70).upper()),
    ]
    rule_results_df = quality.evaluate_quality_rules(
        make_documents_df(spark, [(doc_id, f"THE OF {text}") for doc_id, text in rows])
    )
    ablations_df = quality.compute_rule_ablations(
        rule_results_df, quality.PROSE_POLICY
    ).where("n_failed > 0")
    assert set(count_rows_by_value(ablations_df)) == {
        ("2", "too_short", True, 2, 2, 24, 0),
        ("2", "shouting", False, 2, 1, 72, 0),
    }
    comparison_df = quality.compare_policies(
        rule_results_df, quality.PROSE_POLICY, quality.CURRENT_POLICY
    )
    transitions = set(
        count_rows_by_value(comparison_df, "kept_before", "kept_after", "n_docs")
    )
    assert transitions == {(True, True, 1), (False, False, 2), (True, False, 1)}


def test_filter_preserves_passing_rows_and_handles_empty_input(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    assert count_rows_by_value(quality.filter_by_quality(docs)) == count_rows_by_value(
        docs.where("text LIKE '% the %'")
    )
    assert quality.filter_by_quality(docs.limit(0), blocked_words=()).isEmpty()
    assert quality.compute_rule_ablations(
        quality.evaluate_quality_rules(docs.limit(0))
    ).isEmpty()


def test_quality_verdicts_agree_with_labels(spark, corpus):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus).collect()
    }
    labels = read_stored_rows(corpus, "labels", "doc_id", "quality", "toxic")
    clean_verdicts = [
        verdicts[doc_id]
        for doc_id, is_high_quality, is_toxic in labels
        if is_high_quality and not is_toxic
    ]
    assert all(row.kept or row.base_failed for row in clean_verdicts)
    assert not any(
        verdicts[doc_id].kept
        for doc_id, is_high_quality, _ in labels
        if not is_high_quality
    )

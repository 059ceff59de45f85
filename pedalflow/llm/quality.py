"""Document quality rules, evaluated into a failure bitmask using only built-in DataFrame functions.

`evaluate_quality_rules` reads each text once and returns its metrics and one bit per failed rule. The stored results
are enough to apply a versioned `QualityPolicy` and measure each rule's impact without rereading the text.
"""

from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.corpus import (
    WORD,
    sanitise_utf8,
    select_texts,
    total,
    with_columns_evaluated_once,
    extract_words,
)
from pedalflow.llm.word_lists import INSULTS, STOP_WORDS

REPEAT_WINDOW = 3

# Failure condition for each rule, as SQL over the metrics. A rule's position determines its bit, and stored results
# depend on that: append new rules instead of changing or removing existing ones.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "few_stop_words": "n_stop_words < 2",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "abusive": "n_blocked_words > 1 AND 1000 * n_blocked_words > 2 * n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


class QualityPolicy(NamedTuple):
    """A versioned set of quality rules enforced for a corpus release."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the enforced rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return the `failures` bitmask restricted to the rules this policy enforces."""
        return F.col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for rows that pass this policy."""
        return self.violations() == 0


BASE_POLICY = QualityPolicy("1", ("too_short", "repetitive"))
PROSE_POLICY = QualityPolicy(
    "2",
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "symbol_heavy",
        "repeated_lines",
        "few_letters",
        "few_stop_words",
    ),
)
CURRENT_POLICY = QualityPolicy("3", (*PROSE_POLICY.rules, "shouting", "abusive"))


def evaluate_quality_rules(
    docs: DataFrame, blocked_words: Collection[str] = INSULTS
) -> DataFrame:
    """Return doc_id, the quality metrics, and a `failures` bitmask of failed rules for each input row.

    Null or empty text scores zero on every metric and fails `too_short`. Null and duplicate ids pass through, and
    other columns are ignored. Requires no shuffle and takes O(n log n) time for a text of n words.
    """
    return _with_quality_metrics(select_texts(docs), blocked_words)


def filter_by_quality(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    blocked_words: Collection[str] = INSULTS,
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns. Each row is evaluated independently."""
    wrapped_docs = docs.select(
        F.struct("*").alias("row"), sanitise_utf8().alias("text")
    )
    return (
        _with_quality_metrics(wrapped_docs, blocked_words)
        .where(policy.keeps())
        .select("row.*")
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and those whose outcome would change if it were toggled.

    Disabling an enforced rule recovers `n_decided` documents and `words_decided` words; enabling an unenforced rule
    drops that many. `always_with` is the bitmask of the other rules that fail whenever this one does. Empty input
    returns no rows.
    """
    failure_counts = rule_results.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    bit = F.col("bit")
    fails_rule = F.col("failures").bitwiseAND(bit) != 0
    changes_outcome = fails_rule & (
        policy.violations().bitwiseAND(F.bitwise_not(bit)) == 0
    )
    return (
        failure_counts.select("*", F.inline(rules))
        .groupBy(
            F.lit(policy.version).alias("policy"),
            "rule",
            (bit.bitwiseAND(policy.mask) != 0).alias("enforced"),
        )
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(changes_outcome, F.col("docs")).otherwise(0)).alias(
                "n_decided"
            ),
            F.sum(F.when(changes_outcome, F.col("words")).otherwise(0)).alias(
                "words_decided"
            ),
            F.bit_and(F.when(fails_rule, F.col("failures").bitwiseXOR(bit))).alias(
                "always_with"
            ),
        )
    )


def compare_policies(
    rule_results: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Return document counts, word counts and combined failure bits for each pair of outcomes under two policies."""
    return rule_results.groupBy(
        old_policy.keeps().alias("kept_before"), new_policy.keeps().alias("kept_after")
    ).agg(
        F.count("*").alias("n_docs"),
        F.sum("n_words").alias("n_words"),
        F.bit_or("failures").alias("failures"),
    )


def _with_quality_metrics(df: DataFrame, blocked_words: Collection[str]) -> DataFrame:
    """Replace the `text` column with its quality metrics and failure bitmask."""
    text, words, lines, terms = map(F.col, ("text", "words", "lines", "terms"))
    tokenized_df = with_columns_evaluated_once(
        df,
        words=extract_words(text),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        terms=F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0),
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "n_lines": F.size(lines),
        "n_letters": F.length(F.array_join(terms, "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(terms, lambda term: term.isin(sorted(STOP_WORDS)))
        ),
        "n_blocked_words": F.size(
            F.filter(terms, lambda term: term.isin(sorted(blocked_words)))
        ),
    }
    metrics_df = with_columns_evaluated_once(
        _with_repeated_windows(tokenized_df),
        **{name: value.cast("long") for name, value in metrics.items()}
    )
    failure_bits = (
        F.when(F.expr(RULES[name]), bit).otherwise(0).cast("long")
        for name, bit in RULE_BITS.items()
    )
    passthrough_columns = [name for name in df.columns if name != "text"]
    return metrics_df.select(
        *passthrough_columns,
        *metrics,
        reduce(lambda a, b: a.bitwiseOR(b), failure_bits).alias("failures")
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add `repeats`, the sorted start positions of the n-grams that occur more than once in `words`.

    Each n-gram is packed into an integer, with its hash in the high bits and its position in the low bits. Sorting
    these cheaply rules out most n-grams. Only those that share a hash are then sorted by their text, so hash
    collisions cannot affect the result.
    """
    words = F.col("words")

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    df = with_columns_evaluated_once(
        df, by_hash=F.sort_array(F.transform(start_words, pack_hash_and_start))
    )
    candidates = _filter_adjacent_duplicates(
        F.col("by_hash"), lambda packed: F.shiftright(packed, 32)
    )
    df = with_columns_evaluated_once(
        df, by_words=F.sort_array(F.transform(candidates, resolve_ngram))
    )
    repeated_ngrams = _filter_adjacent_duplicates(
        F.col("by_words"), lambda entry: entry["words"]
    )
    return with_columns_evaluated_once(
        df, repeats=F.sort_array(repeated_ngrams["start"])
    )


def _filter_adjacent_duplicates(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(entry: Column, index: Column) -> Column:
        return (key(entry) == key(F.get(entries, index - 1))) | (
            key(entry) == key(F.get(entries, index + 1))
        )

    return F.filter(entries, has_adjacent_duplicate)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the given start positions, which must be in ascending order."""
    return total(
        F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
    )

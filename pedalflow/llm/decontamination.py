"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses seed-and-extend: an item's rare bigrams are its seeds, and Smith-Waterman alignment scores each passage with enough
seed hits to be a leak. The seeds are broadcast one benchmark shard at a time; the corpus is never shuffled.

A bigram's rarity is estimated from the corpus frequencies of its words rather than its own count, because the bigrams
of an item that leaked into thousands of documents are frequent but are still its best seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.alignment import MATCH, align
from pedalflow.llm.arrays import (
    WordBatch,
    lengths_to_offsets,
    build_list_array,
    split_words,
    slice_text_batches,
)
from pedalflow.llm.bloom import broadcast_bloom_filter, might_contain
from pedalflow.llm.corpus import (
    DOC_KEY,
    wrap_rows_with_key,
    select_keyed_texts,
    sanitise_utf8,
)
from pedalflow.llm.seeds import SeedIndex
from pedalflow.sources.scratch import lookup_table, materialize

ITEM_WORDS_PER_SHARD = 250_000


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying an alignment as a leak.

    An alignment is a leak if it reaches `min_similarity` of the item's maximum score, or the score of
    `long_match_words` consecutive matches. It must also reach the score of `short_match_words` consecutive matches;
    otherwise any two words of a very short item would flag a document.
    """

    min_similarity: float = 0.45
    long_match_words: int = 13
    short_match_words: int = 3

    def __post_init__(self) -> None:
        if self.short_match_words < 2:
            raise ValueError("short_match_words must be at least 2.")

    def least_score(self, num_words: int) -> int:
        """Return the minimum alignment score that counts as a leak for an item of `num_words` words."""
        scores = range(MATCH * self.short_match_words, MATCH * self.long_match_words)
        qualifying_scores = (
            score
            for score in scores
            if score / (MATCH * num_words) >= self.min_similarity
        )
        return next(qualifying_scores, max(scores.start, scores.stop))


DEFAULT_LEAK_THRESHOLDS = LeakThresholds()


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = DEFAULT_LEAK_THRESHOLDS,
) -> DataFrame:
    """Return one row per document and benchmark item found in it: doc_id, item_id, score, similarity, start, end.

    `benchmark_df` has item_id and text. Words are lowercased and stripped of punctuation before comparison; start and
    end index the document's normalised words. The highest-scoring match is reported, with ties going to the earliest.

    Null and empty texts, and items shorter than `short_match_words`, never match. Null IDs are preserved. Rows are
    deduplicated by ID and text. Other columns are ignored.
    """
    return _find_keyed_leaks(docs_df, benchmark_df, thresholds).drop(*DOC_KEY)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = DEFAULT_LEAK_THRESHOLDS,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a benchmark item, preserving all columns."""
    contaminated_keys_df = lookup_table(
        _find_keyed_leaks(docs_df, benchmark_df, thresholds).select(*DOC_KEY)
    )
    return (
        wrap_rows_with_key(docs_df)
        .join(contaminated_keys_df, DOC_KEY, "anti")
        .select("row.*")
    )


def _find_keyed_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    texts_df = select_keyed_texts(docs_df)
    keyed_items_df = benchmark_df.select(
        "item_id",
        F.xxhash64(sanitise_utf8()).alias("item"),
        sanitise_utf8().alias("text"),
    )
    deduped_df = keyed_items_df.select("item", "text").distinct()
    items_df = _with_word_counts(
        materialize(
            deduped_df.mapInArrow(_hash_item_batches, "item long, words array<long>")
        ),
        texts_df,
    )
    shards = (
        items_df.select(F.sum(F.size("words"))).first()[0] or 0
    ) // ITEM_WORDS_PER_SHARD + 1
    alignments_df = reduce(
        lambda acc, df: acc.union(df),
        (
            _align_item_shard(
                texts_df, items_df.where(F.pmod("item", shards) == shard), thresholds
            )
            for shard in range(shards)
        ),
    )
    best_match = F.max_by(
        F.struct("score", "similarity", "start", "end"),
        F.struct("score", -F.col("start")),
    )
    return (
        alignments_df.groupBy("doc_id", *DOC_KEY, "item")
        .agg(best_match.alias("best"))
        .join(keyed_items_df.select("item", "item_id").distinct(), "item")
        .select("doc_id", *DOC_KEY, "item_id", "best.*")
    )


def _with_word_counts(items_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add `uses`, the corpus frequency of each of an item's `words`. Items with no words are dropped."""
    item_words_df = items_df.select(
        "item", F.posexplode("words").alias("position", "word")
    )
    partial_counts_df = texts_df.select("text").mapInArrow(
        partial(
            _count_word_batches,
            wanted=broadcast_bloom_filter(item_words_df.select("word")),
        ),
        "word long, uses long",
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    return materialize(
        item_words_df.join(word_counts_df, "word", "left")
        .fillna(0, "uses")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "word", "uses"))).alias(
                "counted"
            )
        )
        .selectExpr("item", "counted.word AS words", "counted.uses AS uses")
    )


def _align_item_shard(
    texts_df: DataFrame, items_df: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    """Find the leaks for one shard of items. An item can match a document at several positions."""
    shard = items_df.toArrow()
    words, counts = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("words", "uses")
    )
    lengths = pc.list_value_length(shard["words"]).to_numpy()
    min_scores = np.array(
        [thresholds.least_score(length) for length in lengths.tolist()], np.int64
    )
    index = SeedIndex(
        words.view(np.uint64), counts, lengths_to_offsets(lengths), min_scores
    )
    index_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (shard["item"].to_numpy(), index)
    )
    alignments_df = materialize(
        texts_df.mapInArrow(
            partial(_align_batches, sought=index_broadcast),
            "doc_id long, rank long, variant long, item long, score long, similarity double, start long, end long",
        )
    )
    index_broadcast.unpersist()
    return alignments_df


def _split_normalized_words(strings: pa.Array) -> WordBatch:
    """Split texts into lowercase words, keeping only letters, marks and digits. Words left empty are dropped."""
    words = split_words(strings)
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
    )
    vocabulary = pc.replace_with_mask(lowercased, has_non_alnum, stripped)
    is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[words.codes]
    return WordBatch(
        vocabulary,
        words.codes[is_non_empty],
        lengths_to_offsets(is_non_empty)[words.bounds],
    )


def _hash_item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = _split_normalized_words(batch["text"])
        hashes = build_list_array(words.bounds, words.hashes().view(np.int64))
        yield pa.record_batch({"item": batch["item"], "words": hashes})


def _count_word_batches(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        hashes = _split_normalized_words(batch["text"]).hashes()
        unique_hashes, counts = np.unique(
            hashes[might_contain(wanted.value, hashes)].view(np.int64),
            return_counts=True,
        )
        yield pa.record_batch({"word": unique_hashes, "uses": counts})


def _align_batches(
    batches: Iterator[pa.RecordBatch], sought: Broadcast
) -> Iterator[pa.RecordBatch]:
    item_keys, index = sought.value
    for batch in slice_text_batches(batches):
        words = _split_normalized_words(batch["text"])
        leaks = []
        hashes = words.hashes()
        for row, item, passage_start, passage_end in index.places(hashes, words.bounds):
            score, start, end = align(
                index.words[index.bounds[item] : index.bounds[item + 1]],
                hashes[passage_start:passage_end],
            )
            if score >= index.thresholds[item]:
                offset = passage_start - words.bounds[row]
                leaks.append((row, item, score, offset + start, offset + end))
        rows, items, scores, starts, ends = np.array(leaks, np.int64).reshape(-1, 5).T
        similarities = scores / (MATCH * np.diff(index.bounds)[items])
        leak_cols = {
            "item": item_keys[items],
            "score": scores,
            "similarity": similarities,
            "start": starts,
            "end": ends,
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in ("doc_id", *DOC_KEY)} | leak_cols
        )

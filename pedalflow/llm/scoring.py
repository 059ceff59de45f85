"""Document scoring with a context-mixing byte model and an add-one smoothed unigram baseline."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    sum_segments,
    split_words,
    slice_text_batches,
)
from pedalflow.llm.byte_model import ByteModel, TextScorer, train_byte_model
from pedalflow.llm.corpus import select_texts
from pedalflow.sources.scratch import materialize

COMMON_WORD_BYTES = 16 << 20


def score_documents(
    docs: DataFrame, training: DataFrame, max_broadcast_bytes: int = COMMON_WORD_BYTES
) -> DataFrame:
    """Score every row of `docs` with models trained on all rows of `training`.

    Tokens are ASCII-lowercased words plus an end-of-text token. Returns per input row: doc_id; n_tokens; n_known
    (tokens seen in training); train_tokens; base_score (log10 probability under the add-one unigram model); score
    (log10 probability under the byte model); and bits_per_byte, which is comparable across text lengths.

    Null or empty text has only the end-of-text token. Null and duplicate ids are preserved, and training rows are not
    deduplicated. With no training rows, base_score is 0 and every byte costs 8 bits. Other columns are ignored.

    The most frequent words, up to `max_broadcast_bytes`, are broadcast. Only occurrences of the remaining words are
    shuffled, so frequent words never become skewed join keys.
    """
    training = select_texts(training).select("text")
    vocabulary = materialize(
        training.mapInArrow(_count_word_batches, "word string, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    n_end_tokens = training.count()
    vocab_size, total_words, min_common_count = _compute_vocabulary_stats(
        vocabulary, max_broadcast_bytes
    )
    common_words = (
        vocabulary.where(F.col("uses") >= min_common_count).toArrow().combine_chunks()
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(common_words)
    scored = materialize(
        select_texts(docs)
        .mapInArrow(
            partial(
                _score_batches,
                model=train_byte_model(training),
                common=common_broadcast,
            ),
            "doc_id long, n_words long, log_uses double, others array<string>, bits double, n_bytes long",
        )
        .withColumns(
            {"row_id": F.monotonically_increasing_id(), "n_others": F.size("others")}
        )
    )
    rare_word_stats = (
        scored.select("row_id", F.explode("others").alias("word"))
        .join(vocabulary.where(F.col("uses") < min_common_count), "word")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("uses") + 1)).alias("rare_log_uses"),
        )
    )
    train_tokens = total_words + n_end_tokens
    log_denominator = np.log10(train_tokens + vocab_size + (n_end_tokens > 0) + 1)
    n_tokens = F.col("n_words") + 1
    log_numerators = (
        F.col("log_uses") + F.col("rare_log_uses") + np.log10(n_end_tokens + 1)
    )
    return (
        scored.join(rare_word_stats, "row_id", "left")
        .fillna(0, ["n_rare", "rare_log_uses"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.expr("n_words - n_others + n_rare") + int(n_end_tokens > 0)).alias(
                "n_known"
            ),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (log_numerators - n_tokens * log_denominator).alias("base_score"),
            (F.col("bits") * -np.log10(2)).alias("score"),
            F.expr("bits / n_bytes AS bits_per_byte"),
        )
    )


def _compute_vocabulary_stats(
    vocabulary: DataFrame, max_broadcast_bytes: int
) -> tuple[int, int, int]:
    """Return the vocabulary size, total word count, and power-of-two count cutoff that fits the broadcast limit."""
    log2_buckets = vocabulary.groupBy(
        (F.length(F.bin("uses")) - 1).alias("octave")
    ).agg(
        F.count("*").alias("words"),
        F.sum("uses").alias("uses"),
        F.sum(F.octet_length("word") + 12).alias("bytes"),
    )
    buckets_desc = sorted(log2_buckets.collect(), reverse=True)
    cumulative_bytes = accumulate(row["bytes"] for row in buckets_desc)
    over_limit = [
        row["octave"]
        for row, size in zip(buckets_desc, cumulative_bytes, strict=True)
        if size > max_broadcast_bytes
    ]
    min_common_count = 2 << over_limit[0] if over_limit else 1
    return (
        sum(row["words"] for row in buckets_desc),
        sum(row["uses"] for row in buckets_desc),
        min_common_count,
    )


def _count_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words.vocabulary, "uses": np.bincount(words.codes)}
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: ByteModel, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    scorer = None
    for batch in slice_text_batches(batches, 1 << 20):
        scorer = scorer or TextScorer(model)
        words = split_words(pc.ascii_lower(batch["text"]))
        vocab_idx = (
            pc.index_in(common.value["word"], value_set=words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        log_counts = np.zeros(len(words.vocabulary))
        log_counts[vocab_idx[vocab_idx >= 0]] = np.log10(
            common.value["uses"].to_numpy()[vocab_idx >= 0] + 1
        )
        log_counts = log_counts[words.codes]
        is_uncommon = log_counts == 0
        bits, n_bytes = scorer(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "log_uses": sum_segments(log_counts, words.bounds),
                "others": build_list_array(
                    lengths_to_offsets(is_uncommon)[words.bounds],
                    words.vocabulary.take(words.codes[is_uncommon]),
                ),
                "bits": bits,
                "n_bytes": n_bytes,
            }
        )

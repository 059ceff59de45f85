"""Train the context-mixing model on a whole corpus and score texts with it.

Bit counts are additive, so they are aggregated exactly over all documents. The mixer is trained online: the corpus's
n-grams are partitioned into streams, each stream trains its own mixer, and the mixers are averaged (McDonald, Hall and
Mann, "Distributed Training Strategies for the Structured Perceptron", 2010). The model is frozen for scoring, so a
text's score depends neither on other texts in its batch nor on held-out texts.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import (
    GOLDEN_RATIO_64,
    to_utf8_bytes,
    lengths_to_offsets,
    sum_segments,
    mark_run_starts,
    slice_text_batches,
)
from pedalflow.llm.context_mixing import (
    MAX_COUNT,
    MAX_ORDER,
    TABLE_BITS,
    Mixer,
    extract_bit_decisions,
    gram_bits,
    fit_mixer,
    compute_slot_indices,
)
from pedalflow.sources.scratch import materialize

GRAMS_PER_TASK = 1 << 18
_MAX_BUFFERED_GRAMS = 1 << 20
_MAX_GRAM_REPEATS = 4096
_BLOCK_BITS = 16
_CACHE_BITS = 22
_CHUNK_GRAMS = 1 << 19
_COUNT_DTYPE = np.dtype([("counter", "<u4"), ("uses", "<i8")])


class ByteModel(NamedTuple):
    """A trained model. Its count tables take 62 MB regardless of corpus size."""

    tables: Broadcast
    mixer: Mixer


class TextScorer:
    """Scores texts within one task, storing the costs of recent n-grams in a direct-mapped cache."""

    def __init__(self, model: ByteModel) -> None:
        self._price = partial(gram_bits, model.tables.value, model.mixer)
        self._grams = np.full(1 << _CACHE_BITS, np.iinfo(np.uint64).max, np.uint64)
        self._costs = np.zeros(1 << _CACHE_BITS, np.float32)

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's coding cost in bits and its normalised length in bytes."""
        chunks, offsets = extract_byte_ngrams(strings)
        return sum_segments(
            np.concatenate(list(map(self._costs_of, chunks))), offsets
        ), np.diff(offsets)

    def _costs_of(self, grams: np.ndarray) -> np.ndarray:
        slots = self._places(grams)
        costs = self._costs[slots]
        cache_misses = np.flatnonzero(self._grams[slots] != grams)
        encoded = pa.array(grams[cache_misses]).dictionary_encode()
        new_grams = encoded.dictionary.to_numpy()
        new_costs = self._price(new_grams)
        costs[cache_misses] = new_costs[encoded.indices.to_numpy()]
        new_slots = self._places(new_grams)
        self._grams[new_slots] = new_grams
        is_cached = self._grams[new_slots] == new_grams
        self._costs[new_slots[is_cached]] = new_costs[is_cached]
        return costs

    @staticmethod
    def _places(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(GOLDEN_RATIO_64) >> np.uint64(64 - _CACHE_BITS)).view(
            np.int64
        )


def extract_byte_ngrams(strings: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the n-gram ending at every byte of the texts, in chunks of bounded size, and each text's offsets.

    Texts are normalised by lowercasing A-Z, collapsing whitespace and appending a line feed. They are also left-padded
    with line feeds to provide context for their first bytes.
    """
    normalized = [
        b" ".join(text.lower().split()) + b"\n" for text in to_utf8_bytes(strings)
    ]
    lengths = np.fromiter(map(len, normalized), np.int64, len(normalized))
    padding = b"\n" * 7
    data = padding + padding.join(normalized)
    windows = np.ndarray(len(data) - len(padding), ">u8", data, strides=(1,))
    in_text = np.ones(len(windows), bool)
    in_text[
        lengths_to_offsets(lengths + len(padding))[1:-1, None]
        - np.arange(1, len(padding) + 1)
    ] = False
    chunks = (
        slice(start, start + _CHUNK_GRAMS)
        for start in range(0, len(windows), _CHUNK_GRAMS)
    )
    gram_mask = np.uint64(256 ** (MAX_ORDER + 1) - 1)
    return (
        (windows[chunk] & gram_mask)[in_text[chunk]] for chunk in chunks
    ), lengths_to_offsets(lengths)


def train_byte_model(train_df: DataFrame) -> ByteModel:
    """Train a model on the `text` column, which must not be null. Empty input gives a uniform distribution over bytes."""
    partial_counts_df = train_df.select("text").mapInArrow(
        _count_ngram_batches, "gram long, uses long"
    )
    grams_df = materialize(
        partial_counts_df.groupBy("gram").agg(F.sum("uses").alias("uses"))
    )
    num_distinct, mean_count = grams_df.select(F.count("*"), F.avg("uses")).first()
    shards = num_distinct // GRAMS_PER_TASK + 1
    tables = train_df.sparkSession.sparkContext.broadcast(
        _build_count_tables(grams_df, shards)
    )
    return ByteModel(
        tables,
        (
            _train_mixer(grams_df, tables, shards, mean_count)
            if num_distinct
            else Mixer.untrained()
        ),
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(mark_run_starts(keys[sort_order]))
    return keys[sort_order[group_starts]], np.add.reduceat(
        values[sort_order], group_starts
    )


def _count_ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = counts = empty = np.zeros(0, np.int64)
    for chunk in (
        chunk
        for batch in slice_text_batches(batches)
        for chunk in extract_byte_ngrams(batch["text"])[0]
    ):
        new_grams, new_counts = np.unique(chunk.view(np.int64), return_counts=True)
        grams, counts = _sum_by_key(
            np.append(grams, new_grams), np.append(counts, new_counts)
        )
        if len(grams) > _MAX_BUFFERED_GRAMS:
            yield pa.record_batch({"gram": grams, "uses": counts})
            grams = counts = empty
    yield pa.record_batch({"gram": grams, "uses": counts})


def _build_count_tables(grams_df: DataFrame, shards: int) -> list[np.ndarray]:
    """Build one table per context order, counting the zero and one bits that followed each slot's contexts."""
    # N-grams with the same context suffix share most of their slots, so aggregate them in the same partition.
    contexts = [
        F.shiftright("gram", 8).bitwiseAND(256**order - 1)
        for order in range(1, MAX_ORDER + 1)
    ]
    blocks = (
        grams_df.repartition(shards, contexts[3])
        .sortWithinPartitions(*contexts)
        .mapInArrow(_count_bits_by_block, "order long, block long, tallies binary")
        .groupBy("order", "block")
        .applyInArrow(_merge_block_counts, "order long, block long, counts binary")
        .toArrow()
    )
    tables = {
        order: np.zeros((1 << bits, 2), np.uint16) for order, bits in TABLE_BITS.items()
    }
    for order, block, counts in zip(*blocks.columns, strict=True):
        block_view = tables[order.as_py()][block.as_py() << _BLOCK_BITS :][
            : 1 << _BLOCK_BITS
        ]
        block_view[:] = np.frombuffer(
            counts.as_buffer(), np.uint16, block_view.size
        ).reshape(-1, 2)
    return list(tables.values())


def _count_bits_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = batch["gram"].to_numpy().view(np.uint64)
        counts = np.repeat(batch["uses"].to_numpy(), 8)
        prefixes, bits = extract_bit_decisions(grams)
        for order in TABLE_BITS:
            counter_ids, sums = _sum_by_key(
                (compute_slot_indices(grams, prefixes, order) * 2 + bits).ravel(),
                counts,
            )
            blocks, offsets = np.divmod(counter_ids, 2 << _BLOCK_BITS)
            partial_counts = np.rec.fromarrays([offsets, sums], dtype=_COUNT_DTYPE)
            block_starts = np.flatnonzero(mark_run_starts(blocks))
            packed = [
                block_counts.tobytes()
                for block_counts in np.split(partial_counts, block_starts[1:])
            ]
            yield pa.record_batch(
                {
                    "order": np.full(len(block_starts), order),
                    "block": blocks[block_starts],
                    "tallies": packed,
                }
            )


def _merge_block_counts(
    key: tuple[pa.Scalar, ...], tallied: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a block's partial counts. Counts that would overflow are scaled down in pairs to preserve their odds."""
    sums = np.zeros(2 << _BLOCK_BITS, np.int64)
    for batch in tallied:
        partial_counts = np.frombuffer(
            b"".join(batch["tallies"].to_pylist()), _COUNT_DTYPE
        )
        np.add.at(
            sums,
            partial_counts["counter"].astype(np.int64),
            partial_counts["uses"].copy(),
        )
    pairs = sums.reshape(-1, 2)
    scales = MAX_COUNT / np.maximum(pairs.max(axis=1, keepdims=True), MAX_COUNT)
    counts = np.rint(pairs * scales).astype(np.uint16)
    yield pa.record_batch(
        {
            "order": [key[0].as_py()],
            "block": [key[1].as_py()],
            "counts": [counts.tobytes()],
        }
    )


def _train_mixer(
    grams_df: DataFrame, tables: Broadcast, num_streams: int, mean_count: float
) -> Mixer:
    """Train and merge per-stream mixers. Salting splits frequent n-grams' counts so every stream resembles the corpus."""
    num_repeats = F.least(F.ceil(F.col("uses") / mean_count), F.lit(_MAX_GRAM_REPEATS))
    salted_df = (
        grams_df.withColumn("turn", F.explode(F.sequence(F.lit(1), num_repeats)))
        .withColumns(
            {"uses": F.col("uses") / num_repeats, "turn": F.xxhash64("gram", "turn")}
        )
        .withColumn("stream", F.pmod("turn", F.lit(num_streams)).cast("int"))
    )
    mixer_params = (
        salted_df.repartitionById(num_streams, "stream")
        .groupBy("stream")
        .applyInArrow(
            lambda stream: _train_stream_mixer(stream, tables),
            "part string, position long, value double",
        )
        .groupBy("part", "position")
        .agg(F.expr("if(part = 'weights', avg(value), sum(value)) AS value"))
        .toArrow()
        .sort_by("position")
    )
    field_names = mixer_params["part"].to_numpy()
    return Mixer(
        *(
            mixer_params["value"].to_numpy()[field_names == name]
            for name in Mixer._fields
        )
    )


def _train_stream_mixer(stream: pa.Table, tables: Broadcast) -> pa.Table:
    stream = stream.sort_by("turn")
    mixer = fit_mixer(
        tables.value,
        stream["gram"].to_numpy().view(np.uint64),
        stream["uses"].to_numpy(),
    )
    return pa.concat_tables(
        pa.table(
            {
                "part": [name] * len(values),
                "position": np.arange(len(values)),
                "value": values,
            }
        )
        for name, values in mixer._asdict().items()
    )

"""Pack tokenized documents into fixed-length training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm counts the open sequences
at each fill level and places each chunk to minimize the sum of the squared counts. This keeps gaps of every size
available, so nearly every sequence is filled exactly without splitting any document that fits in one sequence.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import lengths_to_offsets, concat_ranges, slice_text_batches
from pedalflow.llm.corpus import select_texts
from pedalflow.llm.tokenizing import BatchTokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
DOCUMENTS_PER_STREAM = 32_768
TEXT_BYTES_PER_STREAM = 128 << 20
ID_BYTES = 4


class SumOfSquaresPacker:
    """Online bin packer that assigns chunks to sequences of `capacity` tokens, numbered from zero."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._levels = np.zeros(capacity + 1, np.int64)
        self._open_at: list[list[int]] = [[] for _ in range(capacity)]
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return its sequence id and offset. Ties go to the highest fill level."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._capacity}."
            )
        level = self._best_level(length)
        if level:
            sequence_id = self._open_at[level].pop()
            self._levels[level] -= 1
        else:
            sequence_id = self._started
            self._started += 1
        if level + length < self._capacity:
            self._open_at[level + length].append(sequence_id)
            self._levels[level + length] += 1
        return sequence_id, level

    def _best_level(self, length: int) -> int:
        source_counts = self._levels[: self._capacity - length + 1]
        source_deltas = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max
        )
        target_deltas = 2 * self._levels[length:] + 1
        # Empty and full sequences are not counted in the sum.
        source_deltas[0] = target_deltas[-1] = 0
        return (
            len(source_counts) - 1 - int((source_deltas + target_deltas)[::-1].argmin())
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize, chunk and pack documents, returning the `chunk_documents` columns plus sequence_id and offset."""
    return pack_chunks(
        chunk_documents(docs, tokenizer_path, capacity, end_id),
        estimate_stream_count(docs),
        capacity,
    )


def estimate_stream_count(docs: DataFrame) -> int:
    """Estimate how many independent packers are needed to limit the documents and text bytes per task.

    Each packer leaves some sequences partially filled, so the count is kept as low as possible.
    """
    n_docs, text_bytes = docs.select(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return (
        max(n_docs // DOCUMENTS_PER_STREAM, (text_bytes or 0) // TEXT_BYTES_PER_STREAM)
        + 1
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Returns doc_id, start, length, doc_tokens and `ids`, which holds little-endian unsigned 32-bit integers. Null or
    empty text produces one chunk containing only `end_id`. Every input row is processed, even if its id is null or
    duplicated; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return select_texts(docs).mapInArrow(
        partial(
            _chunk_batches, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, n_streams: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add sequence_id and offset to rows with a `length`, preserving all other columns.

    Rows are hash-partitioned into streams and sorted by descending length, so short chunks fill the remaining gaps.
    The hash also breaks ties, making the result independent of input partitioning and task retries. Sequence ids are
    unique but not consecutive.
    """

    @F.arrow_udf("sequence long, offset long")
    def place_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = SumOfSquaresPacker(capacity)
        for lengths in batches:
            placements = np.array(
                [packer.place(length) for length in lengths.to_pylist()], np.int64
            ).reshape(-1, 2)
            yield pa.StructArray.from_arrays(list(placements.T), ["sequence", "offset"])

    row_hash = F.xxhash64("piece")
    stream_id = F.pmod(row_hash, F.lit(n_streams)).cast("int")
    # Each partition holds one sorted stream. Only the lengths are sent to Python; token ids stay in the JVM.
    return (
        chunks.drop("sequence_id", "offset")
        .select(F.struct("*").alias("piece"))
        .repartitionById(n_streams, stream_id)
        .sortWithinPartitions(F.desc("piece.length"), row_hash)
        .withColumn("at", place_chunks.asNondeterministic()("piece.length"))
        .select(
            "piece.*",
            (F.col("at.sequence") * n_streams + stream_id).alias("sequence_id"),
            "at.offset",
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence: padded `ids`, n_tokens, doc_ids and offsets.

    Sequences whose length is a power of two are already a valid batch shape and are not padded.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids, padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in slice_text_batches(batches):
        tokenizer = tokenizer or BatchTokenizer(definition.value)
        ids, bounds = tokenizer.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        doc_tokens = np.diff(bounds) + 1
        chunk_counts = -(-doc_tokens // capacity)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
        lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
        offsets = (lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_indices),
                    [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
                ),
            }
        )

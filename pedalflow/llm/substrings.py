"""Exact substring deduplication: remove long passages that already occur in an earlier document.

Comparing a fingerprint of every window would shuffle several times the size of the corpus. Instead, recompression
assigns each window an anchor, and consecutive windows with the same anchor are merged into one row, an anchor span.
Three grouping stages then prune the candidates without missing any duplicates:

1. By anchor. A span whose anchor occurs in no other document contains no duplicates.
2. By span content. If an earlier document has an identical span, the whole span is a duplicate.
3. By window, only for first occurrences of spans that share an anchor but differ, e.g. at a duplicate's boundary.

Content is compared by a 64-bit hash, together with the span's anchor or a hash of the window's first and last words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.arrays import (
    WordBatch,
    lengths_to_offsets,
    build_list_array,
    find_segment_indices,
    hash_ranges,
    concat_ranges,
    mark_run_starts,
    mix64,
    split_words,
    slice_text_batches,
)
from pedalflow.llm.corpus import DOC_KEY, select_keyed_texts
from pedalflow.llm.recompression import compute_window_anchors
from pedalflow.operators.skew import salted_join
from pedalflow.sources.scratch import keeps_only_result, materialize

WINDOW_WORDS = 50
_SPAN_COLUMNS = [*DOC_KEY, "start", "end"]
_SPAN_SCHEMA = "rank long, variant long, start int, end int"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row: doc_id, n_words, n_removed, `text` (the remaining words, joined by single spaces)
    and `removed`, the maximal ranges of removed words as (start, end) with the end exclusive.

    Windows are matched against the original input. Duplicates within a document, or between rows with the same id,
    are retained. Null ids sort last. A null or empty text has no words. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    keyed_docs = select_keyed_texts(docs)
    candidates = _find_candidate_spans(keyed_docs, window)
    fingerprints = keyed_docs.join(
        _group_spans_by_document(candidates.where("NOT copied")), DOC_KEY
    ).mapInArrow(
        partial(_fingerprint_window_batches, window=window),
        "rank long, variant long, content long, edges int, copied boolean, spans array<struct<start: int, end: int>>",
    )
    min_rank = F.min("rank").over(Window.partitionBy("content", "edges"))
    duplicates = fingerprints.withColumn(
        "copied", F.col("copied") | (F.col("rank") > min_rank)
    ).where("copied")
    spans = (
        candidates.where("copied")
        .select(*_SPAN_COLUMNS)
        .union(duplicates.select(*DOC_KEY, F.inline("spans")))
    )
    return keyed_docs.join(_group_spans_by_document(spans), DOC_KEY, "left").mapInArrow(
        _remove_span_batches,
        "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>",
    )


@keeps_only_result
def _find_candidate_spans(rows: DataFrame, window: int) -> DataFrame:
    """Return anchor spans that may contain duplicates; `copied` flags those found in full in an earlier document."""
    anchor_spans = materialize(
        rows.drop("doc_id").mapInArrow(
            partial(_extract_anchor_span_batches, window=window),
            f"{_SPAN_SCHEMA}, anchor long, content long",
        )
    )
    min_rank = F.min("rank").alias("first")
    span_count = F.count("*").alias("uses")
    shared_anchors = materialize(
        anchor_spans.groupBy("anchor")
        .agg(
            min_rank,
            span_count,
            F.max("rank").alias("last"),
            F.expr("min(content) < max(content) AS varied"),
        )
        .where("first < last")
        .drop("last")
    )
    candidates = materialize(
        salted_join(anchor_spans, shared_anchors, ["anchor"], "uses").drop("uses")
    )
    # If all spans of an anchor are identical, e.g. inside a copied text, its minimum rank is enough to flag duplicates.
    identical = candidates.where("NOT varied AND rank > first")
    varied = candidates.where("varied").drop("first")
    content_stats = materialize(
        varied.groupBy("anchor", "content").agg(min_rank, span_count)
    )
    cols = [*_SPAN_COLUMNS, F.expr("rank > first AS copied")]
    return identical.select(cols).union(
        salted_join(varied, content_stats, ["anchor", "content"], "uses").select(cols)
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _spans_to_positions(
    batch: pa.RecordBatch, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a batch's document-relative `spans` to start and end positions in its flattened word array."""
    spans = batch["spans"].flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    return (
        doc_offsets + spans.field("start").to_numpy(),
        doc_offsets + spans.field("end").to_numpy(),
    )


def _positions_to_spans(
    batch: pa.RecordBatch, words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert flattened positions to document keys and relative spans. Inverse of `_spans_to_positions`."""
    row_indices = find_segment_indices(words.bounds, starts)
    return {
        "rank": batch["rank"].take(row_indices),
        "variant": batch["variant"].take(row_indices),
        "start": (starts - words.bounds[row_indices]).astype(np.int32),
        "end": (ends - words.bounds[row_indices]).astype(np.int32),
    }


def _find_consecutive_runs(
    positions: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive positions with equal labels."""
    is_run_start = mark_run_starts(positions - np.arange(len(positions)), *labels)
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def _extract_anchor_span_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 1 << 20):
        words = split_words(batch["text"])
        hashes = words.hashes()
        positions = words.window_starts(window)
        anchors = compute_window_anchors(hashes, window)[positions]
        first_idx, last_idx = _find_consecutive_runs(
            positions, anchors, find_segment_indices(words.bounds, positions)
        )
        starts = positions[first_idx]
        ends = positions[last_idx] + window
        keys = {
            "anchor": anchors[first_idx].view(np.int64),
            "content": hash_ranges(hashes, starts, ends).view(np.int64),
        }
        yield pa.record_batch(_positions_to_spans(batch, words, starts, ends) | keys)


def _fingerprint_window_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint the windows in `spans`, flagging those that also occur in an earlier document of the batch slice.

    Each document emits one row per distinct unflagged window, plus one row with a document-specific `content` key for
    all its flagged windows. This map-side deduplication means a slice contributes one row to a window's group,
    however frequent the window is.
    """
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        span_starts, span_ends = _spans_to_positions(batch, words)
        positions = np.sort(
            concat_ranges(span_starts, span_ends - span_starts - window + 1)
        )
        row_indices = find_segment_indices(words.bounds, positions)
        ranks = batch["rank"].to_numpy()[row_indices]
        fingerprints = hash_ranges(hashes, positions, positions + window)
        group_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
        min_ranks = np.full(len(group_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, group_ids, ranks)
        is_duplicate = ranks > min_ranks[group_ids]

        labels = row_indices * (len(group_ids) + 1) + np.where(
            is_duplicate, len(group_ids), group_ids
        )
        first_idx, last_idx = _find_consecutive_runs(positions, labels)
        order = np.argsort(labels[first_idx], kind="stable")
        first_idx = first_idx[order]
        last_idx = last_idx[order]
        spans = _positions_to_spans(
            batch, words, positions[first_idx], positions[last_idx] + window
        )
        label_starts = np.flatnonzero(mark_run_starts(labels[first_idx]))
        out_idx = first_idx[label_starts]
        variants = spans["variant"].take(label_starts)
        yield pa.record_batch(
            {
                "rank": ranks[out_idx],
                "variant": variants,
                "content": np.where(
                    is_duplicate[out_idx],
                    variants.to_numpy() + ranks[out_idx],
                    fingerprints[out_idx].view(np.int64),
                ),
                "edges": (
                    hashes[positions[out_idx]]
                    ^ mix64(hashes[positions[out_idx] + window - 1])
                ).astype(np.int32),
                "copied": is_duplicate[out_idx],
                "spans": build_list_array(
                    np.append(label_starts, len(first_idx)),
                    pa.StructArray.from_arrays(
                        [spans["start"], spans["end"]], ["start", "end"]
                    ),
                ),
            }
        )


def _remove_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        n_starts, n_ends = (
            np.bincount(bounds, minlength=len(words.codes) + 1)
            for bounds in _spans_to_positions(batch, words)
        )
        keep_mask = np.cumsum(n_starts - n_ends)[:-1] == 0
        retained_bounds = lengths_to_offsets(keep_mask)[words.bounds]
        retained_words = build_list_array(
            retained_bounds, words.vocabulary.take(words.codes[keep_mask])
        )

        removed_positions = np.flatnonzero(~keep_mask)
        row_indices = find_segment_indices(words.bounds, removed_positions)
        first_idx, last_idx = _find_consecutive_runs(removed_positions, row_indices)
        doc_positions = removed_positions - words.bounds[row_indices]
        spans = pa.StructArray.from_arrays(
            [doc_positions[first_idx], doc_positions[last_idx] + 1], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(words.bounds - retained_bounds),
                "text": pc.binary_join(retained_words, " "),
                "removed": build_list_array(
                    np.searchsorted(removed_positions[first_idx], words.bounds), spans
                ),
            }
        )

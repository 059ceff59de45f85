"""Exact and near-duplicate line removal, with an edit distance threshold that grows with line length.

Exact duplicates are grouped by digest. Near-duplicate candidates come from a segment-partition edit distance join
that shuffles only keys, not text. Only the first occurrence of each candidate line is then fetched and verified.
Lines allowed more than `MAX_KEYED_EDITS` edits generate too many keys for this and are handled in `long_lines`.
"""

from array import array
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import chain, pairwise
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import mark_run_starts, slice_text_batches
from pedalflow.llm.corpus import (
    DOC_KEY,
    wrap_rows_with_key,
    select_keyed_texts,
    sanitise_utf8,
    select_texts,
    with_columns_evaluated_once,
)
from pedalflow.llm.line_groups import (
    LINE_KEY,
    LINE_KEY_SCHEMA,
    get_candidate_group_sizes,
    has_skewed_groups,
    later_copies,
    split_skewed_groups,
)
from pedalflow.llm.long_lines import later_long_copies
from pedalflow.llm.segments import SegmentKeyGenerator, EditTolerance
from pedalflow.operators.skew import MAX_HOT_KEYS, salted_join
from pedalflow.sources.scratch import keeps_only_result, materialize, shuffles_freed

DEFAULT_TOLERANCE = EditTolerance()
LINES_PER_SHARD = 100_000
MAX_KEYED_EDITS = 2

# Match the seed of Spark's xxhash64 so that Python and the JVM compute the same digest for a line.
_DIGEST_SEED = 42
# Keys are shuffled as packed arrays of entries. The two lowest bits of a key flag whether the line is indexed under
# it and whether another line is already known to share it.
_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("digest", "<u8")])
_INDEXED = np.uint64(1)
_SHARED = np.uint64(2)
_FLAG_BITS = np.uint64(2)


def deduplicate_lines(
    docs: DataFrame, tolerance: EditTolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Remove each line that is within the edit tolerance of an earlier input line in any document.

    Lines are split on line feeds and ordered by doc_id, then position. Returns one row per input row: doc_id, the
    remaining `text`, n_lines, n_removed, and `removed`, the zero-based numbers of the removed lines.

    Blank lines are never removed or counted. Null text stays null. Null ids sort last, and rows with the same id are
    ordered by a hash of their text; rows with the same id and text keep the same lines. Other columns are ignored.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), tolerance).select(
        "row.doc_id",
        "text",
        F.size(F.filter("lines", _has_word)).cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
        "removed",
    )


def drop_duplicate_lines(
    docs: DataFrame, tolerance: EditTolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Deduplicate text as in `deduplicate_lines`, preserving all columns and dropping rows that become blank."""
    rewritten = _rewrite_documents(docs, tolerance).where(
        (F.size("removed") == 0) | _has_word(F.col("text"))
    )
    return rewritten.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _has_word(text: Column) -> Column:
    """Check for a non-whitespace character. Unlike a regex, trimming does not decode the whole text."""
    return F.ltrim(text, F.lit(whitespace)) != ""


def _rewrite_documents(docs: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each input `row` with its `lines`, the `removed` line numbers, and the remaining `text`."""
    keyed_docs = wrap_rows_with_key(docs)
    with shuffles_freed(docs.sparkSession):
        duplicate_keys = _find_duplicate_line_keys(docs, keyed_docs, tolerance)
    removals = duplicate_keys.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("numbers")
    )
    split_docs = with_columns_evaluated_once(
        keyed_docs.join(removals, DOC_KEY, "left"),
        lines=F.split(sanitise_utf8("row.text"), "\n"),
        removed=F.coalesce("numbers", F.array().cast("array<int>")),
    )
    retained_slices = F.zip_with(
        F.array_prepend("removed", -1),
        F.array_append("removed", F.size("lines")),
        lambda prev_removed, next_removed: F.slice(
            "lines", prev_removed + 2, next_removed - prev_removed - 1
        ),
    )
    remaining_text = F.array_join(F.flatten(retained_slices), "\n")
    return with_columns_evaluated_once(
        split_docs, text=F.when(F.col("row.text").isNotNull(), remaining_text)
    )


def _find_duplicate_line_keys(
    docs: DataFrame, keyed_docs: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return the (rank, variant, line_no) key of every line to remove. Keys may appear more than once."""
    lines = (
        select_keyed_texts(docs)
        .select(*DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(_has_word(F.col("line")))
        .select(
            F.struct(*LINE_KEY).alias("place"),
            F.xxhash64("line").alias("digest"),
            F.hash("line").alias("checksum"),
            F.length("line").alias("length"),
            "line",
        )
    )
    occurrences = materialize(lines.drop("line"))
    n_lines = occurrences.count()
    min_long_length = (MAX_KEYED_EDITS + 1) * tolerance.characters_per_edit
    capped_tolerance = replace(
        tolerance, max_edits=min(tolerance.max_edits, MAX_KEYED_EDITS)
    )
    # The shorter line of a pair determines which join finds it; the other may be longer by up to the edit limit.
    short_line_docs = (
        docs
        if capped_tolerance == tolerance
        else _filter_short_lines(docs, min_long_length + MAX_KEYED_EDITS)
    )
    candidate_keys = _find_candidate_keys(
        short_line_docs, capped_tolerance, shards=n_lines // LINES_PER_SHARD + 1
    )
    all_digests = occurrences.select("digest").union(candidate_keys.select("digest"))
    use_count = F.count("*").alias("uses")
    candidate_digests = materialize(
        all_digests.groupBy("digest").agg(use_count).where("uses > 1")
    )
    candidates = materialize(
        salted_join(occurrences, candidate_digests, ["digest"], "uses", "semi")
    )
    first_occurrences = materialize(
        candidates.groupBy("digest", "checksum").agg(
            F.min("place").alias("first"), use_count
        )
    )
    exact_duplicates = (
        salted_join(candidates, first_occurrences, ["digest", "checksum"], "uses")
        .where("place > first")
        .select("place.*")
    )
    members = _fetch_member_lines(
        keyed_docs, first_occurrences.join(candidate_keys, "digest")
    )
    duplicate_keys = exact_duplicates.union(
        later_copies(
            (
                split_skewed_groups(members, capped_tolerance)
                if has_skewed_groups(candidate_keys)
                else members
            ),
            capped_tolerance,
        )
    )
    if capped_tolerance == tolerance:
        return duplicate_keys

    # Skip repeats of frequent lines: they are already marked as duplicates and would skew the partitions.
    frequent_lines = F.broadcast(
        first_occurrences.where(F.col("uses") > max(n_lines // MAX_HOT_KEYS, 1))
    )
    long_lines = (
        lines.where(F.col("length") >= min_long_length)
        .join(frequent_lines, ["digest", "checksum"], "left")
        .where("first IS NULL OR place = first")
    )
    return duplicate_keys.union(later_long_copies(long_lines, tolerance))


def _filter_short_lines(docs: DataFrame, length: int) -> DataFrame:
    short_lines = F.filter(F.split("text", "\n"), lambda line: F.length(line) < length)
    return select_texts(docs).withColumn("text", F.array_join(short_lines, "\n"))


@keeps_only_result
def _find_candidate_keys(
    docs: DataFrame, tolerance: EditTolerance, shards: int
) -> DataFrame:
    """Return (key, digest, size) for keys that index one line and are shared by another, with `size` lines per key."""
    shared_keys = materialize(
        select_texts(docs)
        .select("text")
        .mapInArrow(
            partial(_shard_entry_batches, tolerance=tolerance, shards=shards),
            "shard int, entries binary",
        )
        .repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(_filter_shared_entries, "key long, digest long, indexed boolean")
        .groupBy("key", "digest")
        .agg(F.bool_or("indexed").alias("indexed"))
    )
    return salted_join(
        shared_keys, get_candidate_group_sizes(shared_keys, "key"), ["key"], "size"
    ).drop("indexed")


def _fetch_member_lines(keyed_docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return each group member's line key, segment key, group size and text, read from its `first` occurrence."""
    line_request = F.struct("first.line_no", "key", "size")
    requests_by_doc = members.groupBy("first.rank", "first.variant").agg(
        F.collect_list(line_request).alias("wanted")
    )
    # Select the whole row, as the later rewrite does, so Spark can reuse one document shuffle for both joins.
    member_lines = keyed_docs.join(requests_by_doc, DOC_KEY).mapInArrow(
        _fetch_line_batches, f"{LINE_KEY_SCHEMA}, key long, size long, line string"
    )
    return member_lines.withColumn("line", sanitise_utf8("line"))


def _mark_shared_keys(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over key-sorted entries: the first entry per key, and entries whose key has multiple digests."""
    is_first = mark_run_starts(entries["key"] >> _FLAG_BITS)
    group_ids = np.cumsum(is_first) - 1
    has_multiple_digests = np.zeros(len(entries), bool)
    has_multiple_digests[group_ids[mark_run_starts(entries["digest"]) & ~is_first]] = (
        True
    )
    return is_first, has_multiple_digests[group_ids]


def _shard_entry_batches(
    batches: Iterator[pa.RecordBatch], tolerance: EditTolerance, shards: int
) -> Iterator[pa.RecordBatch]:
    """Generate keys for the distinct lines of each batch slice and assign them to shards.

    When lines in a slice share a key, one is sharded by key and the rest by digest. This avoids skew: each slice
    routes only one entry by that key, however frequent it is.
    """
    generate_keys = SegmentKeyGenerator(tolerance)
    for batch in slice_text_batches(batches, 8 << 20):
        keys = array("Q")
        digests = array("Q")
        indexed = []
        for line in dict.fromkeys(
            chain.from_iterable(text.split("\n") for text in batch["text"].to_pylist())
        ):
            line_keys, line_indexed = generate_keys(line)
            keys.extend(line_keys)
            indexed.extend(line_indexed)
            digests.extend(
                [xxhash.xxh64_intdigest(line.encode(), _DIGEST_SEED)] * len(line_keys)
            )
        entries = np.empty(len(keys), _ENTRY_DTYPE)
        entries["key"] = (np.array(keys, np.uint64) << _FLAG_BITS) | (
            np.array(indexed, bool) * _INDEXED
        )
        entries["digest"] = digests
        entries = entries[np.argsort(entries["key"], kind="stable")]
        is_first, is_shared = _mark_shared_keys(entries)
        entries["key"] |= is_shared * _SHARED

        shard_ids = np.where(
            is_shared & ~is_first, entries["digest"], entries["key"] >> _FLAG_BITS
        ) % np.uint64(shards)
        order = np.argsort(shard_ids, kind="stable")
        entries, shard_ids = entries[order], shard_ids[order].astype(np.int32)
        shard_starts = np.flatnonzero(mark_run_starts(shard_ids))
        packed = [
            entries[start:end].tobytes()
            for start, end in pairwise([*shard_starts, len(entries)])
        ]
        yield pa.record_batch(
            {"shard": shard_ids[shard_starts], "entries": pa.array(packed, pa.binary())}
        )


def _filter_shared_entries(shard: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(shard["entries"].to_pylist()), _ENTRY_DTYPE)
    entries = entries[np.argsort(entries["key"])]
    entries = entries[_mark_shared_keys(entries)[1] | ((entries["key"] & _SHARED) > 0)]
    return pa.table(
        {
            "key": (entries["key"] >> _FLAG_BITS).astype(np.int64),
            "digest": entries["digest"].astype(np.int64),
            "indexed": (entries["key"] & _INDEXED) > 0,
        }
    )


def _get_text_field(rows: pa.StructArray) -> pa.Array:
    return rows.field([field.name.lower() for field in rows.type].index("text"))


def _fetch_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(
        input_batch.append_column("text", _get_text_field(input_batch["row"]))
        for input_batch in batches
    ):
        requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        row_indices = np.repeat(
            np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
        )
        lines = pc.split_pattern(batch["text"], "\n")
        fetched_lines = lines.values.take(
            lines.offsets.to_numpy()[row_indices] + requests["line_no"].to_numpy()
        )
        columns = {name: batch[name].take(row_indices) for name in DOC_KEY} | {
            name: requests[name] for name in requests.column_names
        }
        yield pa.record_batch(columns | {"line": fetched_lines})

"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

The index follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Two
fingerprints within k bits differ by at most k // 2 bits in their upper half or (k - 1) // 2 in their lower half.
Candidates are found by probing a small Hamming ball around each half, then verified on the full fingerprint.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.graphs.components import label_components
from pedalflow.llm.arrays import to_utf8_bytes, slice_text_batches
from pedalflow.llm.corpus import DOC_KEY, wrap_rows_with_key, select_keyed_texts
from pedalflow.operators.skew import salted_join
from pedalflow.sources.scratch import keeps_only_result, lookup_table, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SEGMENT_BITS = 32


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than a shingle forms one shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, `fingerprint` as a signed long, and `component_id` for each input row.

    Documents within a Hamming distance of `max_distance` are linked, and `component_id` is the smallest doc_id in the
    connected component. Null and empty texts have fingerprint zero and are linked as usual. So are rows with null ids,
    but `component_id` is null only if all ids in the component are. Rows sharing an id are each matched on their text.
    """
    members = _with_canonical_docs(docs, shingle_words, max_distance)
    return members.selectExpr("doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each connected component, preserving all columns.

    Ties are broken by a hash of the text and then by the other columns.
    """
    is_canonical = F.expr("rank = leader.rank AND variant = leader.variant AS leads")
    row_counts = (
        _with_canonical_docs(docs, shingle_words, max_distance)
        .groupBy(*DOC_KEY, is_canonical)
        .count()
    )
    duplicate_keys = lookup_table(
        row_counts.where("NOT leads OR count > 1").drop("count")
    )
    keyed_docs = wrap_rows_with_key(docs)
    deduplicated = keyed_docs.join(duplicate_keys, DOC_KEY, "anti")
    if not duplicate_keys.where("leads").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(*DOC_KEY).orderBy(
                F.to_json(F.col("row").dropFields("text"))
            )
        )
        canonical_copies = keyed_docs.join(
            duplicate_keys.where("leads"), DOC_KEY, "semi"
        ).withColumn("copy", row_number)
        deduplicated = deduplicated.union(
            canonical_copies.where("copy = 1").drop("copy")
        )
    return deduplicated.select("row.*")


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Given distinct `fingerprint` values, return each pair (a, b) within `max_distance` bits exactly once."""
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "max_distance must be from 0 to 4; beyond that the Hamming balls are too large to list."
        )
    upper_radius = max_distance // 2
    lower_radius = (max_distance - 1) // 2
    upper_pairs = _find_segment_pairs(
        fingerprints, SEGMENT_BITS, upper_radius, max_distance
    )
    if lower_radius < 0:
        return upper_pairs
    exceeds_upper_radius = (
        F.bit_count(_extract_segment(F.col("a").bitwiseXOR(F.col("b")), SEGMENT_BITS))
        > upper_radius
    )
    return upper_pairs.union(
        _find_segment_pairs(fingerprints, 0, lower_radius, max_distance).where(
            exceeds_upper_radius
        )
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        fingerprints = np.array(
            [
                compute_simhash(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ],
            np.uint64,
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )


def _with_canonical_docs(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and canonical document (`leader`), which has the smallest key in its component."""
    fingerprints = materialize(
        select_keyed_texts(docs).mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words),
            "doc_id long, rank long, variant long, fingerprint long",
        )
    )
    return salted_join(
        fingerprints,
        _find_canonical_docs(fingerprints, max_distance),
        ["fingerprint"],
        "copies",
    )


@keeps_only_result
def _find_canonical_docs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's row count (`copies`) and canonical document (`leader`). Duplicates share one node."""
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    nodes = materialize(
        prints.groupBy("fingerprint").agg(first_doc, F.count("*").alias("copies"))
    )
    labelled_nodes = materialize(
        label_components(nodes, "fingerprint", find_hamming_pairs(nodes, max_distance))
    )
    canonical_docs = materialize(
        labelled_nodes.groupBy("component").agg(
            F.min("first").alias("leader"), F.count("*").alias("size")
        )
    )
    return salted_join(labelled_nodes, canonical_docs, ["component"], "size").select(
        "fingerprint", "copies", "leader"
    )


def _extract_segment(value: Column, shift: int) -> Column:
    return F.shiftrightunsigned(value, shift).bitwiseAND(2**SEGMENT_BITS - 1)


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array of all XOR masks that flip at most `radius` bits of a segment."""
    bits = [1 << position for position in range(SEGMENT_BITS)]
    return F.lit(
        np.array(
            [
                sum(subset)
                for size in range(radius + 1)
                for subset in combinations(bits, size)
            ],
            np.int64,
        )
    )


def _find_segment_pairs(
    fingerprints: DataFrame, shift: int, radius: int, max_distance: int
) -> DataFrame:
    """Find pairs within `max_distance` that differ by at most `radius` bits in the segment starting at bit `shift`.

    Probes join directly with small buckets. For skewed buckets, they also enumerate the Hamming ball around the other
    segment and join on the full fingerprint, which bounds the work per probe regardless of bucket size.
    """
    segment_index = fingerprints.select(
        F.col("fingerprint").alias("b"),
        _extract_segment(F.col("fingerprint"), shift).alias("bucket"),
    )
    skewed_buckets = materialize(
        segment_index.groupBy("bucket")
        .count()
        .where(F.col("count") > F.size(_hamming_ball_masks(max_distance)))
    )
    probes = (
        segment_index.select(
            F.col("b").alias("a"),
            F.col("bucket").alias("home"),
            F.explode(_hamming_ball_masks(radius)).alias("flips"),
        )
        .withColumn("bucket", F.expr("home ^ flips"))
        .where("bucket <= home")
    )
    is_canonical_order = F.expr("bucket < home OR a < b")
    is_within_distance = F.expr("bit_count(a ^ b)") <= max_distance
    pair_dfs = [
        probes.join(
            segment_index.join(skewed_buckets, "bucket", "anti"), "bucket"
        ).where(is_canonical_order & is_within_distance)
    ]
    if not skewed_buckets.isEmpty():
        remaining_masks = F.array(
            *(
                _hamming_ball_masks(max_distance - n_flipped)
                for n_flipped in range(radius + 1)
            )
        )
        other_segment_mask = F.shiftleft("rest", SEGMENT_BITS - shift)
        candidates = (
            probes.join(skewed_buckets, "bucket", "semi")
            .withColumn("rest", F.explode(remaining_masks[F.bit_count("flips")]))
            .withColumn(
                "b",
                F.col("a")
                .bitwiseXOR(F.shiftleft("flips", shift))
                .bitwiseXOR(other_segment_mask),
            )
        )
        pair_dfs.append(
            candidates.where(is_canonical_order & is_within_distance).join(
                segment_index.select("b"), "b", "semi"
            )
        )
    return reduce(DataFrame.union, (pairs.select("a", "b") for pairs in pair_dfs))

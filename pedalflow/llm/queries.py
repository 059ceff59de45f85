"""Queries that run each operator with production settings on the full corpus tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.corpus import read_corpus_table
from pedalflow.llm.decontamination import find_leaks
from pedalflow.llm.extraction import extract_main_text
from pedalflow.llm.identifiers import PATTERNS
from pedalflow.llm.lines import deduplicate_lines
from pedalflow.llm.packing import chunk_documents, pack_chunks, estimate_stream_count
from pedalflow.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    compute_rule_ablations,
    evaluate_quality_rules,
)
from pedalflow.llm.sanitisation import sanitise
from pedalflow.llm.scoring import score_documents
from pedalflow.llm.simhash import near_duplicate_groups
from pedalflow.llm.substrings import remove_repeated_passages
from pedalflow.llm.warc import extract_archived_pages, read_archives, write_archives
from pedalflow.sources.scratch import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer_path() -> str:
    """Return the production tokenizer's path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents with an exact or fuzzy benchmark match, returning the item, score and match position."""
    return find_leaks(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    docs = read_corpus_table(spark, folder, "documents")
    chunks = chunk_documents(docs, tokenizer_path or default_tokenizer_path())
    checksummed_chunks = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(checksummed_chunks, estimate_stream_count(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the metadata of each verified record."""
    archive_dir = scratch_folder(spark)
    write_archives(read_corpus_table(spark, folder, "pages"), archive_dir)
    return extract_archived_pages(read_archives(spark, archive_dir)).drop("url", "html")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of the identifier spans, and all redacted spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models trained on 6/7 of the corpus. Null ids go to the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = score_documents(docs, training=docs.where(~is_held_out))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failure bits, and results under the base and current policies."""
    results = evaluate_quality_rules(read_corpus_table(spark, folder, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    policy_flags = [
        (~BASE_POLICY.keeps()).alias("base_failed"),
        CURRENT_POLICY.keeps().alias("kept"),
    ]
    return results.select(
        *leading_cols,
        *policy_flags,
        *(name for name in results.columns if name not in leading_cols),
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents that fail each quality rule, and those filtered out by that rule alone."""
    return compute_rule_ablations(
        evaluate_quality_rules(read_corpus_table(spark, folder, "documents"))
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within one edit per 20 characters."""
    return deduplicate_lines(read_corpus_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))

"""Turn raw documents into packed training sequences.

The cheap row-level filter runs first. Line deduplication precedes near-duplicate detection so that boilerplate
cannot make unrelated documents look similar, and decontamination runs on the final training text.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.corpus import read_corpus_table
from pedalflow.llm.decontamination import decontaminate
from pedalflow.llm.lines import drop_duplicate_lines
from pedalflow.llm.packing import assemble_sequences, pack_documents
from pedalflow.llm.quality import filter_by_quality
from pedalflow.llm.queries import default_tokenizer_path
from pedalflow.llm.simhash import drop_near_duplicates
from pedalflow.session import build_session
from pedalflow.sources.scratch import Passes, scratch_scope, shuffles_freed


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, recompute n_chars, and drop documents that end up empty."""
    deduplicated = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their token ids, checksum and sequence positions."""
    return pack_documents(docs, default_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`. Each result is written as Parquet and read by the next stage.

    After each write, the stage's input, intermediate tables and shuffle files are cleaned up.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_outputs = Passes()
    for _, stage in STAGES:
        with scratch_scope(), shuffles_freed(spark):
            docs = stage_outputs.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the padded sequences."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("sequences", help="new folder for the training sequences")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(args.local), args.corpus)).write.parquet(
        args.sequences
    )


if __name__ == "__main__":
    main()

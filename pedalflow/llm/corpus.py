"""Helpers for reading corpus tables, keying and ordering documents, and splitting text into words.

Document IDs may be null or duplicated, so operators identify a document by the composite key `DOC_KEY`: `rank`, its ID
with nulls sorted last, and `variant`, a hash of its text. Rows with the same key are duplicates of one document, and
each of them gets that document's result. Null text is treated as empty, and invalid UTF-8 bytes are read as
replacement characters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.sources.tables import table_path

DOC_KEY = ["rank", "variant"]
NULL_ID_RANK = 2**63 - 1
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table without enforcing a schema."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


def sanitise_utf8(column: str = "text", default: str = "") -> Column:
    """Replace nulls and invalid UTF-8. Parquet readers do not validate the encoding, but Python's decoder does."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(default))


def _doc_key_columns() -> list[Column]:
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK))
    return [
        rank.alias("rank"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("variant"),
    ]


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitised, non-null `text`."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitise_utf8().alias("text")
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the same columns as `select_texts`, plus the `DOC_KEY` columns."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *_doc_key_columns(),
        sanitise_utf8().alias("text")
    )


def wrap_rows_with_key(docs_df: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and nest the input columns in a `row` struct to avoid name collisions."""
    return docs_df.select(*_doc_key_columns(), F.struct("*").alias("row"))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    Catalyst inlines a projected expression into each filter and lambda that uses it, but not a generator's output.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.sources.tables import small_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "rank variant row words lines failures n_words removed fingerprint component copy spans start length ids "
    "sequence_id score digest payload"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "\n\nÉcole İstanbul STRASSE ß \U0001f6b2 glued too \x00 \x1c\x85 \r\n",
    "same " * 120,
    "tick tock " * 70,
    "x" * 30_000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate pseudo-words mixed with English stop words, with little overlap between seeds."""
    rng = Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 3))
        )

    return " ".join(random_word() for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, null and negative IDs, a duplicate ID and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_prose(20, 60_000)),
        (None, generate_prose(21, 80)),
        (None, None),
        (-3, generate_prose(22, 80)),
        (30, generate_prose(23, 80)),
        (30, generate_prose(24, 80)),
        *[(31, generate_prose(25, 80))] * 2,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        small_table(spark, rows, "doc_id long, text string")
    ).repartition(3)


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def count_rows_by_value(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))

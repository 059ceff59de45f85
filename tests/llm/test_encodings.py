"""Test handling of invalid UTF-8. All text is synthetic and deliberately corrupted."""

import pytest

import corpus_pipeline
from pedalflow.llm import queries
from pedalflow.sources.tables import small_table
from tests.llm.support import count_rows_by_value, generate_prose

FOOTER = b"\nThe caf\xe9 on the corner, \xff\xfe write to a@example.org \xe2\x82"
BENCHMARK_ITEM = generate_prose(9, 30).encode().replace(b"a", b"\xe4")
TEXTS = [
    generate_prose(n, 90).encode() + FOOTER + suffix
    for n, suffix in enumerate([b"", b"", b"!", b"\n" + BENCHMARK_ITEM])
]


def write_tables(spark, folder, transform):
    def make_text_df(id_column, contents):
        binary_df = small_table(
            spark,
            list(enumerate(map(transform, contents))),
            f"{id_column} long, text binary",
        )
        return binary_df.selectExpr(id_column, "string(text) AS text")

    make_text_df("doc_id", TEXTS).write.parquet(f"{folder}/documents.parquet")
    make_text_df("item_id", [BENCHMARK_ITEM]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    pages_df = make_text_df("page_id", TEXTS).selectExpr(
        "page_id", "text AS url", "text AS html"
    )
    pages_df.write.parquet(f"{folder}/pages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def misencoded(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("misencoded"), bytes)


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("repaired"),
        lambda text: text.decode(errors="replace").encode(),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_leaks,
        queries.deduplicated_lines,
        queries.near_duplicates,
        queries.packed_pieces,
        queries.personal_data,
        queries.quality_verdicts,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_invalid_bytes_are_read_as_replacement_characters(
    spark, misencoded, repaired, query
):
    actual, expected = (
        sorted(map(repr, query(spark, folder).collect()))
        for folder in (misencoded, repaired)
    )
    assert actual == expected != []


def test_archive_round_trip_preserves_payload_size(spark, misencoded):
    sizes = count_rows_by_value(
        queries.archive_round_trip(spark, misencoded), "page_id", "payload_bytes"
    )
    assert sorted(sizes) == list(enumerate(map(len, TEXTS)))

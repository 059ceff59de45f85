"""Tests for the corpus pipeline stages, individually and end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pedalflow.sources.scratch import materialize
from pedalflow.sources.tables import small_table
from tests.llm.support import (
    count_rows_by_value,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import get_shuffle_file_sizes

BENCHMARK_ITEM = generate_prose(99, 30)


def write_input_tables(spark, folder, rows):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    small_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rows = [
        (1, f"{generate_prose(1, 80)}\nAll rights reserved."),
        (2, f"All rights reserved!\n{generate_prose(2, 80)}"),
        (3, "buy now " * 50),
        (4, generate_prose(1, 80)),
        (5, generate_prose(2, 80).title()),
        (6, f"{generate_prose(6, 80)} {BENCHMARK_ITEM}"),
    ]
    docs = input_df = write_input_tables(spark, tmp_path, rows)
    expected_ids_by_stage = [[1, 2, 4, 5, 6], [1, 2, 5, 6], [1, 2, 6], [1, 2]]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert (docs.dtypes, sorted(row.doc_id for row in docs.collect())) == (
            input_df.dtypes,
            expected_ids,
        )
    assert set(count_rows_by_value(docs, "text", "n_chars")) == {
        (text, len(text)) for text in (rows[0][1], generate_prose(2, 80))
    }
    assert count_rows_by_value(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id"
    ) == {(1, 0): 1, (2, 0): 1}


@pytest.mark.parametrize(
    ("rows", "packed"),
    [(make_edge_case_rows(), {-3: 1, 20: 1, 30: 2, 31: 1, None: 1}), ([], {})],
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed):
    write_input_tables(spark, tmp_path, rows)
    assert count_rows_by_value(
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0"), "doc_id"
    ) == {(doc_id,): count for doc_id, count in packed.items()}


def test_shuffle_files_are_cleaned_up_after_line_deduplication(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("line_dedup", corpus_pipeline.remove_repeated_lines)],
    )
    write_input_tables(
        spark,
        tmp_path,
        [
            (1, generate_prose(1, 80)),
            (2, f"{generate_prose(1, 80)}!"),
            (3, generate_prose(3, 80)),
        ],
    )
    sizes_before = get_shuffle_file_sizes(spark)
    assert count_rows_by_value(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == {
        (1,): 1,
        (3,): 1,
    }
    assert get_shuffle_file_sizes(spark).keys() <= sizes_before.keys()

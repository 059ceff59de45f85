"""Compare queries with their reference SQL and check the physical plans of those that must run only in the JVM."""

import re

import pytest

from pedalflow.llm import queries, sanitisation, sql
from pedalflow.queries.sql import load_statement
from tests.support import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.archive_round_trip, "archive_records"),
        (queries.quality_verdicts, "base_measurements"),
        (queries.language_model_scores, "add_one_scores"),
    ],
)
def test_leading_columns_match_reference_sql(spark, corpus, query, name):
    expected = run_sql(corpus, load_statement(name, sql.SQL_DIR))
    assert_tables_equal(
        query(spark, corpus).toArrow().select(range(expected.num_columns)), expected
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.quality_rule_ablations, queries.personal_data],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, corpus, capsys, monkeypatch, query
):
    for helper_name in ("materialize", "lookup_table"):
        monkeypatch.setattr(sanitisation, helper_name, lambda df: df)
    query(spark, corpus).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )

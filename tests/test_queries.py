"""Test every exact query against its reference SQL."""

import pytest

from pedalflow.cli import QUERIES
from pedalflow.queries import sql
from tests.support import (
    assert_tables_equal,
    query_expected_rows,
    started_ahead,
    trip,
    write_inputs,
)

QUERIES_WITH_SQL = [name for name in QUERIES if (sql.FOLDER / f"{name}.sql").exists()]


@pytest.fixture(scope="module")
def barren(tmp_path_factory):
    """Write inputs containing only one invalid trip, so that every model is empty."""
    return write_inputs(
        tmp_path_factory.mktemp("barren"), raw_trips=[trip(None, ended_at=None)]
    )


@pytest.fixture(scope="module")
def results(request):
    with started_ahead(request, QUERIES) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["city", "awkward", "barren"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, tables):
    assert_tables_equal(
        results[name, tables].result(),
        query_expected_rows(request.getfixturevalue(tables), name),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimate_handles_input_with_no_valid_trips(spark, barren, name):
    expected_row_counts = {"daily_demand_regression": 12, "distinct_rides": 2}
    assert QUERIES[name](spark, barren).count() == expected_row_counts.get(name, 0)

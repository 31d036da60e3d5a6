"""Tests for each query against its reference SQL on sample data, edge cases and empty tables."""

from pathlib import Path

import pytest

from seriesmill.catalog import QUERIES
from tests.support import SQL_STATEMENTS, assert_same_rows, run_sql

QUERIES_WITH_SQL = sorted(name for name, sql in SQL_STATEMENTS.items() if sql)


@pytest.mark.parametrize("tables", ["sample_dir", "edge_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_all_queries_are_documented():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__}" not in guide
    ] == []

"""Check that each query with a SQL equivalent matches DuckDB's result on edge-case data."""

import pytest

from barforge.registry import discover_queries
from barforge.statements import has_statement, load_statement
from tests.comparing import assert_same_rows, records, run_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(spark, data_dir, start_cases):
    return start_cases(lambda name: records(QUERIES[name](spark, data_dir)))


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(data_dir, load_statement(name)))

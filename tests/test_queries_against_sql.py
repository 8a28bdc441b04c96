"""Test that every query with a SQL equivalent matches DuckDB in four input scenarios."""

import pytest

from trialstar.queries import discover_queries, discover_sql_files

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in discover_sql_files()]

# Maps each scenario to its Spark session and data directory fixture names.
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward_at_scale": ("spark_at_scale", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("sql_case", CASES.values(), ids=list(CASES))
def test_query_matches_sql(sql_comparisons, name, sql_case):
    sql_comparisons[name, sql_case].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL}))
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []

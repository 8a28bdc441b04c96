"""Comparing results with those of DuckDB, as bags of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from trialstar.queries import render_duckdb_sql
from trialstar.schemas import TABLE_SCHEMAS
from trialstar.sources.tables import table_path

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each source table that the folder has."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """The rows of a DuckDB statement over the source tables."""
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Equal in any order, with repeats, and floats equal to nine digits."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    got, wanted = (sorted(map(tuple, side), key=_sort_key) for side in (rows, expected))
    for left, right in zip(got, wanted):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(got) == len(wanted)


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    """The same column names, types and rows as the DuckDB statement ``name``."""
    with connect(data_dir) as connection:
        expected = connection.sql(render_duckdb_sql(name))
        assert actual.columns == expected.columns
        assert [_DUCKDB_TYPES[kind] for _, kind in actual.dtypes] == [
            *map(str, expected.types)
        ]
        assert_same_rows(actual, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right

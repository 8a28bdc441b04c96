"""Helpers for global row numbering and binary search over sorted arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from trialstar.operators.checkpoints import measure
from trialstar.operators.ordering import number_rows


def assign_positions(rows: DataFrame, *order_by: Column) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` structs with a zero-based ``position``, and the row count.

    Ties are broken by a hash of the whole row, so results are deterministic. Duplicate rows get
    consecutive positions and can be split across tasks to avoid skew.
    """
    keys = [f"key_{i}" for i in range(len(order_by) + 2)]
    tie_breakers = xxhash64(to_json(struct("*"))), monotonically_increasing_id()
    # Materialize the input because a sort reads it twice, first to sample partition boundaries.
    keyed = measure(
        rows.select(struct("*"), *order_by, *tie_breakers).toDF("row", *keys)
    )
    return number_rows(keyed.frame, keys, "position", start=0).drop(*keys), keyed.n_rows


def pack_row_without(rows: DataFrame, excluded_col: str) -> Column:
    """Pack all columns except ``excluded_col`` into a ``row`` struct to avoid name collisions."""
    return struct(*(f"`{name}`" for name in rows.drop(excluded_col).columns)).alias(
        "row"
    )


def unpack_row(rows: DataFrame, **fields: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing the given ``fields``."""
    row = col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal from a single JSON string to avoid one Spark call per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def count_at_most(bounds: Sequence, element_type: DataType, value: Column) -> Column:
    """Count the ascending ``bounds`` that are <= ``value`` by binary search. Return 0 for null."""
    bounds_array = array_literal(bounds, element_type)
    steps = array(*(lit(2**power) for power in range(len(bounds).bit_length(), -1, -1)))

    def advance(n: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds_array, n + step) <= value, n + step
        ).otherwise(n)

    return aggregate(steps, lit(0), advance)

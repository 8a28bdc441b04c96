"""Declarative data quality checks over a set of tables, evaluated in a single query plan."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, sign, zeroifnull
from pyspark.sql.types import NumericType

from trialstar.operators.reshape import union_all

# SQL for each test's failure count within a column's (is_null, is_negative, is_in_key) group.
_FAILURES = {
    "not_null": "if(is_null, n_rows, 0)",
    "unique": "if(is_null, 0, n_repeated_values)",
    "relationships": "if(is_null OR is_in_key, 0, n_rows)",
    "not_negative": "if(is_negative, n_rows, 0)",
}


class Field(NamedTuple):
    """A column of a named table."""

    table: str
    column: str


@dataclass(frozen=True)
class Check:
    """A data quality test on a single column.

    ``not_null`` fails for each null row, ``unique`` for each duplicated non-null value,
    ``relationships`` for each row whose non-null value is missing from ``parent``, and
    ``not_negative`` for each row below 0.
    """

    test: str
    field: Field
    parent: Field | None = None

    def __post_init__(self) -> None:
        if self.test not in _FAILURES:
            raise ValueError(
                f"unknown test {self.test!r}; choose from {', '.join(_FAILURES)}"
            )
        if (self.test == "relationships") != (self.parent is not None):
            raise ValueError(
                "a relationships test needs a parent, and no other test takes one"
            )

    @property
    def key(self) -> Field:
        """The referenced parent column, or the tested column if there is no parent."""
        return self.parent or self.field


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Count the failures of every check. A failing check does not stop the others.

    A key and the foreign keys that reference it form a ``family``, in which value counts are
    computed per ``member`` column. This evaluates all tests in one large shuffle without joining
    the tables, and map-side aggregation prevents skew from hot values.

    Returns:
        ``model_name``, ``column_name``, ``test_name``, ``failures`` and ``passed``.
    """
    families = {check.key: [check.key] for check in checks}
    for check in checks:
        if check.field not in families[check.key]:
            families[check.key].append(check.field)
    tables = dict(tables)
    # Reduce columns with only a not_negative test to their sign, to shuffle fewer distinct values.
    exact_fields = {
        field for c in checks if c.test != "not_negative" for field in (c.field, c.key)
    }
    for table, column in families.keys() - exact_fields:
        tables[table] = tables[table].withColumn(column, sign(column).cast("bigint"))
    values = _stack_values(tables, list(families.values()))
    stack_args = ", ".join(
        f"'{test}', {failures_sql}" for test, failures_sql in _FAILURES.items()
    )
    failure_counts = _profile_members(
        values, max(map(len, families.values()))
    ).selectExpr(
        "family",
        "member",
        f"stack({len(_FAILURES)}, {stack_args}) AS (test_name, failures)",
    )
    requested_checks = [
        {
            "family": list(families).index(check.key),
            "member": families[check.key].index(check.field),
            "model_name": check.field.table,
            "column_name": check.field.column,
            "test_name": check.test,
        }
        for check in checks
    ]
    return (
        failure_counts.sparkSession.createDataFrame(
            pa.Table.from_pylist(requested_checks)
        )
        .join(failure_counts, ["family", "member", "test_name"], "left")
        .groupBy("model_name", "column_name", "test_name")
        .agg(zeroifnull(F.sum("failures")).alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def _stack_values(
    tables: Mapping[str, DataFrame], families: list[list[Field]]
) -> DataFrame:
    """Unpivot tested columns into rows tagged with ``family`` and ``member``.

    Each table is scanned once. There is one value column per data type, and each row populates
    only the one matching its family's type.
    """
    dtypes = [
        tables[key.table].schema[key.column].dataType.simpleString()
        for key, *_ in families
    ]
    value_types = list(dict.fromkeys(dtypes))
    rows_by_table = defaultdict(list)
    for family, (fields, dtype) in enumerate(zip(families, dtypes)):
        for member, (table, column) in enumerate(fields):
            exprs = (
                f"CAST(`{column}` AS {dtype})" if t == dtype else "NULL"
                for t in value_types
            )
            rows_by_table[table].append(f"{family}, {member}, {', '.join(exprs)}")
    aliases = ", ".join(
        ["family", "member", *(f"value_{i}" for i in range(len(value_types)))]
    )
    return union_all(
        tables[table].selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS ({aliases})"
        )
        for table, rows in rows_by_table.items()
    )


def _profile_members(values: DataFrame, n_members: int) -> DataFrame:
    """Count each member's rows and duplicated values.

    Counts are grouped by ``is_null``, ``is_negative`` and ``is_in_key``.
    """
    schema = values.drop("family", "member").schema
    counts = values.groupBy("family", *schema.names).agg(
        *(expr(f"count_if(member = {m}) AS n_{m}") for m in range(n_members))
    )
    is_null = " AND ".join(f"{f.name} IS NULL" for f in schema)
    negative_exprs = [
        f"{f.name} < 0" for f in schema if isinstance(f.dataType, NumericType)
    ]
    metrics_sql = ", ".join(
        f"struct(sum(n_{m}) AS n_rows, count_if(n_{m} > 1) AS n_repeated_values)"
        for m in range(n_members)
    )
    return (
        counts.groupBy(
            "family",
            expr(is_null).alias("is_null"),
            expr(" OR ".join(negative_exprs) or "false").alias("is_negative"),
            expr("n_0 > 0").alias("is_in_key"),
        )
        .agg(expr(f"array({metrics_sql}) AS members"))
        .select("*", posexplode("members").alias("member", "figures"))
        .select("*", "figures.*")
    )

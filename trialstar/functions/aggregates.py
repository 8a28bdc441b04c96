"""Aggregate expressions shared across plans."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, col(value_col))))


def top_by(label_col: str, value_col: str) -> Column:
    """Return the label with the largest value. Unlike ``max_by``, break ties by smallest label."""
    return F.min(struct(-col(value_col), label_col))[label_col]

"""Helpers for exploding nested values into rows and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit, struct

from trialstar.functions.json_text import (
    ALLOW_DUPLICATE_KEYS,
    extract_envelope_value,
    parse_envelope,
)
from trialstar.functions.lists import ListColumn
from trialstar.functions.text import trim_spaces


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that downstream steps can reuse them without re-evaluation.

    The optimizer inlines a projected expression into every filter that references it. Emitting the
    values from a single-row generator acts as an optimization barrier and prevents this.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(F.array(values)))


def with_json(df: DataFrame, name: str, json_col: str, value_type: str) -> DataFrame:
    """Parse ``json_col`` into the column ``name``, which is null for malformed JSON.

    If an object has duplicate keys, the last value is used.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS, "true")
    parsed = compute_once(df, _envelope=parse_envelope(json_col, value_type))
    return parsed.withColumn(
        name, extract_envelope_value(col("_envelope"), value_type)
    ).drop("_envelope")


def explode_entries(df: DataFrame, list_col: ListColumn, name: str) -> DataFrame:
    """Explode a list into one row per entry, trimmed to match its dimension. Keeps duplicates."""
    elements = df.withColumn(name, explode(list_col.elements())).drop(list_col.name)
    entries = elements.where(col(name) != "").withColumn(name, trim_spaces(name))
    return entries if list_col.keeps_spaces else entries.where(col(name) != "")


def explode_labelled(
    df: DataFrame,
    arrays: Mapping[str, Column],
    label: str,
    value: str,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Explode all ``arrays`` in a single pass, tagging each element with its array's label."""
    labelled = [
        struct(lit(name).alias(label), array.alias(value))
        for name, array in arrays.items()
    ]
    return df.select(*keep, inline(F.array(*labelled))).withColumn(
        value, explode(value)
    )

"""Encode trials as sets of terms, such as ``phase=PHASE2``, for use as model features."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    lit,
    transform,
)

from trialstar.operators.checkpoints import Measured


def build_terms(single: Mapping[str, Column], several: Mapping[str, Column]) -> Column:
    """Build ``name=value`` terms from non-null ``single`` values and ``several`` array elements."""

    def format_term(name: str, value: Column) -> Column:
        return concat(lit(f"{name}="), value.cast("string"))

    def format_terms(name: str, values: Column) -> Column:
        return transform(values, lambda value: format_term(name, value))

    scalars = array_compact(
        array(*(format_term(name, value) for name, value in single.items()))
    )
    return concat(
        scalars, *(format_terms(name, values) for name, values in several.items())
    )


def get_frequent_terms(records: Measured, support_divisor: int) -> dict[str, int]:
    """Return counts of ``terms`` with support of at least ``1 / support_divisor``, highest first.

    The result size is bounded by ``support_divisor`` times the average number of terms per record,
    regardless of the record count.
    """
    counts = (
        records.frame.select(explode("terms").alias("term")).groupBy("term").count()
    )
    frequent_terms = counts.where(
        support_divisor * col("count") >= records.n_rows
    ).collect()
    return dict(sorted(frequent_terms, key=lambda row: (-row["count"], row["term"])))

"""Reconciliation of metrics computed in two independent ways."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col


def reconcile(
    source: DataFrame, report: DataFrame, keys: Sequence[str], when_absent: Column
) -> DataFrame:
    """Full outer join ``source`` and ``report`` on ``keys`` and compare their ``value`` columns.

    Args:
        when_absent: The default for a value missing from either side, such as 0 for a count.

    Returns:
        The keys, ``source_value``, ``report_value`` and ``is_match`` (null-safe equality).
    """
    joined = source.withColumnRenamed("value", "source_value").join(
        report.withColumnRenamed("value", "report_value"), list(keys), "full"
    )
    filled = joined.withColumns(
        {
            column: coalesce(column, when_absent)
            for column in ("source_value", "report_value")
        }
    )
    return filled.withColumn(
        "is_match", col("source_value").eqNullSafe(col("report_value"))
    )

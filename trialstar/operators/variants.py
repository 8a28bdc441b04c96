"""Canonical spelling selection for groups of spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trialstar.functions.aggregates import top_by
from trialstar.functions.text import match_key
from trialstar.operators.checkpoints import checkpoint
from trialstar.operators.lookup import lookup


def canonical_spellings(spellings: DataFrame, name: str, *group_cols: str) -> DataFrame:
    """Return the spelling with the most ``uses`` in each group that has more than one spelling.

    Returns:
        The grouping columns, the ``canonical`` spelling, ``canonical_uses`` and ``n_members``.
    """
    groups = spellings.groupBy(*group_cols).agg(
        top_by(name, "uses").alias("canonical"),
        F.max("uses").alias("canonical_uses"),
        count("*").alias("n_members"),
    )
    return groups.where(col("n_members") > 1)


def spelling_variants(df: DataFrame, name: str, *group_cols: str) -> DataFrame:
    """Map case, spacing and punctuation variants in column ``name`` to the most frequent spelling.

    Only rows with the same values in ``group_cols`` are compared.

    Returns:
        The grouping columns, ``variant``, ``canonical``, their ``match_key``, ``variant_uses`` and
        ``canonical_uses``.
    """
    counts = df.groupBy(*group_cols, col(name).alias("variant")).agg(
        count("*").alias("uses")
    )
    keyed = checkpoint(counts.withColumn("match_key", match_key("variant")))
    canonical = canonical_spellings(
        keyed.where(col("match_key") != ""), "variant", *group_cols, "match_key"
    )
    variants = lookup(keyed, canonical, [*group_cols, "match_key"], "inner").where(
        "variant != canonical"
    )
    return variants.selectExpr(
        *group_cols,
        "variant",
        "canonical",
        "match_key",
        "uses AS variant_uses",
        "canonical_uses"
    )

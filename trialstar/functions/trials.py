"""Column expressions for trial attributes shared across plans."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from trialstar.vocabulary import (
    ENROLLMENT_BANDS,
    ENROLLMENT_EDGES,
    NON_MEDICAL_WORD,
    UNNAMED_SPONSOR,
)

# Composite natural key: a name may occur under several classes, and each pair is a distinct sponsor.
SPONSOR_KEY = ("lead_sponsor_class", "sponsor_name")


def has_id() -> Column:
    """Check whether a record has a trial ID, which is required to join to the bridge tables."""
    return col("nct_id").isNotNull()


def has_sponsor() -> Column:
    """Check whether a record has a sponsor, defined as having a non-empty sponsor class."""
    return coalesce(col("lead_sponsor_class") != "", lit(False))


def sponsor_name() -> Column:
    """Return the lead sponsor's name. Unnamed sponsors in the same class are treated as one."""
    return coalesce("lead_sponsor_name", lit(UNNAMED_SPONSOR)).alias("sponsor_name")


def enrollment_band() -> Column:
    """Bucket the enrollment count into a size band; null if the count is null."""
    count = col("enrollment_count")
    band = when(count.isNull(), None)
    for label, upper_bound in zip(ENROLLMENT_BANDS, ENROLLMENT_EDGES):
        band = band.when(count < upper_bound, label)
    return band.otherwise(ENROLLMENT_BANDS[-1])


def is_medical_condition(name: str) -> Column:
    """Check that the condition in column ``name`` does not denote healthy volunteers."""
    return ~col(name).rlike(f"(?i){NON_MEDICAL_WORD}")

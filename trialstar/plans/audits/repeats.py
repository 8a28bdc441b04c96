"""Deduplication of trials that a restarted extraction appended to the raw table more than once."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from trialstar.functions.trials import has_id
from trialstar.operators.checkpoints import Measured, measure, staged
from trialstar.operators.lookup import broadcast_limit, lookup

COUNTS = ("n_copies", "n_versions")

_COUNTS_BYTES = 16
_REPEATED = "_repeated"


class Deduplicated(NamedTuple):
    """The result of deduplicating the raw records.

    Attributes:
        kept: One record per ID, with its ``COUNTS``.
        repeats: The ``nct_id`` and ``COUNTS`` of duplicated IDs only.
        without_id: The records with no ID, including duplicates.
    """

    kept: DataFrame
    repeats: Measured
    without_id: DataFrame


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return the IDs that occur more than once, with their record count as ``n_copies``."""
    id_counts = raw.where(has_id()).groupBy("nct_id").agg(count("*").alias("n_copies"))
    return id_counts.where(col("n_copies") > 1)


def deduplicate_trials(raw: DataFrame) -> Deduplicated:
    """Keep one whole record per ID, with its total ``n_copies`` and distinct ``n_versions``.

    The data does not indicate which version is the latest. The most frequent version is kept, and
    ties go to the greatest in column order, so the result is deterministic. Only the few duplicated
    trials and the records with no ID are compared in full and materialized; the rest pass through.
    """
    duplicate_keys = measure(duplicate_ids(raw).select("nct_id"))
    flagged = lookup(
        raw, duplicate_keys.select("nct_id", lit(True).alias(_REPEATED)), "nct_id"
    )
    if duplicate_keys.n_bytes > broadcast_limit(raw.sparkSession):
        # This lookup shuffles all records, so materialize it to avoid reshuffling on each use.
        flagged = staged(flagged)
    is_unique = has_id() & isnull(_REPEATED)
    one = lit(1).cast("bigint")
    unique_records = (
        flagged.where(is_unique).drop(_REPEATED).withColumns(dict.fromkeys(COUNTS, one))
    )
    merged = staged(_merge_duplicates(flagged.where(~is_unique).select(*raw.columns)))
    merged_with_id = merged.where(has_id())
    duplicates_bytes = duplicate_keys.n_bytes + _COUNTS_BYTES * duplicate_keys.n_rows
    copy_index = explode(sequence(one, "n_copies"))
    return Deduplicated(
        kept=unique_records.unionByName(merged_with_id),
        repeats=Measured(
            merged_with_id.select("nct_id", *COUNTS),
            duplicate_keys.n_rows,
            duplicates_bytes,
            {},
        ),
        without_id=merged.where(~has_id())
        .withColumn("_copy", copy_index)
        .select(*raw.columns),
    )


def _merge_duplicates(df: DataFrame) -> DataFrame:
    """Return one record per ID, plus each distinct record with no ID, with their counts."""
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy("nct_id", when(~has_id(), struct(*df.columns)))
        .agg(
            F.max(struct("copies", *df.columns)).alias("kept"),
            F.sum("copies").alias("n_copies"),
            count("*").alias("n_versions"),
        )
        .select("kept.*", *COUNTS)
        .drop("copies")
    )

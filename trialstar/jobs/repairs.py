"""Data cleaning jobs that write corrected copies of the raw table without modifying the input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trialstar.functions.trials import has_id
from trialstar.operators.checkpoints import staged, staging
from trialstar.operators.lookup import broadcast_limit, lookup
from trialstar.plans.audits.repeats import COUNTS, deduplicate_trials
from trialstar.plans.audits.rules import rule_failures, validate_records
from trialstar.plans.extraction.details import fill_primary_purpose
from trialstar.session import run_concurrently
from trialstar.settings import DEFAULTS, Settings
from trialstar.sources.tables import reads_from, write_table


def dedupe(raw: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate by ID into ``deduped_trials``, writing null-ID records to ``trials_without_id``.

    Rerunning the job on its own output finds no duplicates and leaves both tables unchanged.

    Returns:
        The deduplicated records with their copy and version counts.
    """
    if reads_from(raw, path := f"{output_dir}/trials_without_id"):
        raise ValueError(f"cannot replace {path} with rows that are read from it")
    deduped, duplicate_counts, without_id = deduplicate_trials(raw)
    if reads_from(raw, f"{output_dir}/deduped_trials"):
        if not duplicate_counts.n_rows:
            return deduped
        deduped = staged(deduped)
    deduped_table, _ = run_concurrently(
        raw.sparkSession,
        lambda: write_table(deduped.select(*raw.columns), output_dir, "deduped_trials"),
        lambda: write_table(without_id, output_dir, "trials_without_id"),
    )
    # Rereading the written table is only cheaper if the counts can be broadcast to avoid a shuffle.
    if duplicate_counts.n_bytes > broadcast_limit(raw.sparkSession):
        return deduped
    return lookup(deduped_table, duplicate_counts, "nct_id").fillna(1, COUNTS)


def quarantine(
    raw: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Send each record to ``clean_trials`` or, with its broken rules, to ``quarantined_trials``.

    Returns:
        One row per quarantined record and rule.
    """
    is_valid = col("broken_rules") == ""
    with staging(validate_records(raw, settings)) as validated:
        valid_records = validated.where(is_valid).select(*raw.columns)
        _, quarantined = run_concurrently(
            raw.sparkSession,
            lambda: write_table(valid_records, output_dir, "clean_trials"),
            lambda: write_table(
                validated.where(~is_valid), output_dir, "quarantined_trials"
            ),
        )
    return rule_failures(quarantined, settings)


def backfill_purpose(raw: DataFrame, pages: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``backfilled_trials``: all records, with purposes backfilled from ``pages``."""
    return write_table(
        fill_primary_purpose(raw, pages), output_dir, "backfilled_trials"
    )

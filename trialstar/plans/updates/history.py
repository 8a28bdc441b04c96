"""Trial status history (SCD Type 2) and status transition counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from trialstar.functions.outcomes import has_status, percent
from trialstar.functions.trials import has_id
from trialstar.operators.ordering import SortedGroups, lead, group_sum, lag, running_sum
from trialstar.plans.updates.changes import UPDATE_ORDER


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Collapse a trial's consecutive updates with the same status into one row per period.

    Each period ends when the next begins, and the current one has a null ``valid_to``. A trial's
    updates may span any number of partitions.
    """
    status, one = col("overall_status"), lit(1)
    valid_updates = updates.where(has_id() & has_status())
    deduplicated = valid_updates.select("nct_id", *UPDATE_ORDER, status).distinct()
    period_starts = (
        SortedGroups.of(deduplicated, ["nct_id"], UPDATE_ORDER)
        .with_columns(
            previous_status=lag(status),
            update_no=running_sum(one),
            last_no=group_sum(one),
        )
        .where(~status.eqNullSafe(col("previous_status")))
        .with_columns(
            period_no=running_sum(one),
            valid_to=lead(col("extracted_at")),
            next_no=lead(col("update_no")),
        )
    )
    n_updates = coalesce("next_no", col("last_no") + 1) - col("update_no")
    return period_starts.rows().select(
        "nct_id",
        "period_no",
        status,
        "previous_status",
        col("extracted_at").alias("valid_from"),
        "valid_to",
        n_updates.alias("n_updates"),
    )


def count_status_transitions(periods: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, such as suspended to recruiting.

    ``share_pct`` is the pair's percentage of all transitions out of ``from_status``.
    """
    transitions = (
        periods.where(col("previous_status").isNotNull())
        .groupBy(
            col("previous_status").alias("from_status"),
            col("overall_status").alias("to_status"),
        )
        .agg(count("*").alias("n_moves"), count_distinct("nct_id").alias("n_trials"))
    )
    with_totals = SortedGroups.of(
        transitions, ["from_status"], ["to_status"]
    ).with_columns(n_exits=group_sum(col("n_moves")))
    return (
        with_totals.rows()
        .withColumn("share_pct", percent("n_moves", "n_exits"))
        .drop("n_exits")
    )

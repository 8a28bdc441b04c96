"""Outcome counts for each group of the six factors, aggregated directly from trial records.

Each aggregate has a ``label`` and the counts ``total``, ``completed`` and ``abandoned``. A record
is counted once per list entry, so the totals for a list column can exceed the number of trials.
Each record contains both its lists and its status, so no aggregation joins two large tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from trialstar.functions.aggregates import sums
from trialstar.functions.lists import ListColumn
from trialstar.functions.outcomes import COUNT_COLUMNS, count_outcomes, has_status
from trialstar.functions.trials import has_id
from trialstar.operators.reshape import explode_entries
from trialstar.plans.conditions.mapping import condition_entries


def bridge_eligible_trials(trials: DataFrame) -> DataFrame:
    """Return the records eligible for list column aggregations: those with an id and a status."""
    return trials.where(has_id() & has_status())


def tally(trials: DataFrame, label: Column) -> DataFrame:
    """Count outcomes grouped by a single-valued attribute."""
    return (
        trials.where(has_status()).groupBy(label.alias("label")).agg(*count_outcomes())
    )


def count_list_outcomes(
    trials: DataFrame, list_col: ListColumn, *group_cols: str
) -> DataFrame:
    """Count outcomes grouped by the entries of a code or country list and by ``group_cols``."""
    # These lists have low cardinality, so pre-aggregate to avoid exploding every record.
    per_list = (
        bridge_eligible_trials(trials)
        .groupBy(list_col.name, *group_cols)
        .agg(*count_outcomes())
    )
    entries = explode_entries(per_list, list_col, "label")
    return entries.groupBy("label", *group_cols).agg(*sums(*COUNT_COLUMNS))


def count_condition_outcomes(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Count outcomes grouped by normalized condition."""
    return tally(
        condition_entries(bridge_eligible_trials(trials), condition_map),
        col("condition_name"),
    )

"""The six-factor outcome report and the ranking of factors by completion rate spread."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when

from trialstar.functions.aggregates import sums, top_by
from trialstar.functions.lists import COUNTRIES, INTERVENTION_TYPES, PHASES
from trialstar.functions.outcomes import COUNT_COLUMNS
from trialstar.functions.trials import enrollment_band
from trialstar.operators.checkpoints import checkpoint
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import (
    SortedGroups,
    number_rows_single_partition,
    running_sum,
)
from trialstar.operators.reshape import union_all
from trialstar.plans.outcomes.sections import all_sections
from trialstar.plans.outcomes.tallies import (
    tally,
    count_condition_outcomes,
    count_list_outcomes,
)
from trialstar.plans.star import bridges
from trialstar.plans.star.disputes import DISPUTED, outcome_per_trial
from trialstar.plans.star.models import FACT, Models
from trialstar.settings import DEFAULTS, Settings

# Maps each multi-valued factor to its bridge table.
BRIDGED_FACTORS = {
    "phase": bridges.PHASE_BRIDGE,
    "intervention": bridges.INTERVENTION_BRIDGE,
    "condition": bridges.CONDITION_BRIDGE,
    "country": bridges.COUNTRY_BRIDGE,
}

# The sections whose charts keep the natural order of their groups.
_ORDINAL_SECTIONS = ("phase", "enrollment")


def record_outcome_counts(
    trials: DataFrame, condition_map: DataFrame
) -> dict[str, DataFrame]:
    """Count outcomes for each factor from raw or staged records."""
    return _attribute_outcome_counts(trials) | _list_outcome_counts(
        trials, condition_map
    )


def mart_outcome_counts(models: Models) -> dict[str, DataFrame]:
    """Compute the same counts as :func:`record_outcome_counts` from the fact and bridge tables.

    Bridge rows reference a trial, not a record, so joining them to the fact table would fan out a
    trial with ``k`` records to ``k * k`` rows. They are joined to one outcome per trial instead.
    When a trial's records have conflicting outcomes, a bridge row cannot be traced to its source
    record, so those few trials are counted from the disputed records stored with the marts.
    """
    fact = models[FACT]
    trial_outcomes = outcome_per_trial(fact)
    # dim_condition holds a snapshot of the mapping's two columns from when the marts were built.
    disputed = _list_outcome_counts(models[DISPUTED], models["dim_condition"])

    bridge_rows = union_all(
        models[bridge.name].selectExpr(
            "nct_id", f"'{name}' AS factor", f"{bridge.label} AS label"
        )
        for name, bridge in BRIDGED_FACTORS.items()
    )
    undisputed = lookup(bridge_rows, trial_outcomes, "nct_id", skewed_like=fact).where(
        "NOT is_disputed"
    )
    counts = checkpoint(
        union_all(
            [
                undisputed,
                *(df.withColumn("factor", lit(name)) for name, df in disputed.items()),
            ]
        )
        .groupBy("factor", "label")
        .agg(*sums(*COUNT_COLUMNS))
    )
    return _attribute_outcome_counts(fact) | {
        factor: counts.where(col("factor") == factor).drop("factor")
        for factor in BRIDGED_FACTORS
    }


def factor_report(models: Models, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the six sections from the marts. ``chart_order`` orders the bars within each chart."""
    sections = all_sections(mart_outcome_counts(models), models[FACT].count(), settings)
    is_ordinal = col("section_name").isin(*_ORDINAL_SECTIONS)
    bar_order = [when(is_ordinal, col("sort_order")), "c_pct", "label"]
    ranked = SortedGroups.of(sections, ["section_name"], bar_order).with_columns(
        chart_order=running_sum(lit(1))
    )
    return ranked.rows().withColumnRenamed("label", "group_label")


def completion_spread(
    trials: DataFrame, condition_map: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank factors by the range of completion rates among groups meeting the support threshold."""
    n_records = trials.count()
    sections = all_sections(
        record_outcome_counts(trials, condition_map), n_records, settings
    )
    rate = col("c_pct")
    spreads = (
        sections.where(col("total") >= settings.group_support.threshold(n_records))
        .groupBy(col("section_name").alias("factor_name"))
        .agg(
            count("*").alias("n_groups"),
            F.min(struct(rate, "label"))["label"].alias("lowest_label"),
            F.min(rate).alias("lowest_pct"),
            top_by("label", "c_pct").alias("highest_label"),
            F.max(rate).alias("highest_pct"),
            F.round(F.max(rate) - F.min(rate), 1).alias("spread"),
        )
    )
    return number_rows_single_partition(
        spreads, [desc("spread"), "factor_name"], "sort_order"
    )


def _attribute_outcome_counts(trials: DataFrame) -> dict[str, DataFrame]:
    return {
        "sponsor": tally(trials, col("lead_sponsor_class")),
        "enrollment": tally(trials, enrollment_band()),
    }


def _list_outcome_counts(
    trials: DataFrame, condition_map: DataFrame
) -> dict[str, DataFrame]:
    return {
        "phase": count_list_outcomes(trials, PHASES),
        "intervention": count_list_outcomes(trials, INTERVENTION_TYPES),
        "condition": count_condition_outcomes(trials, condition_map),
        "country": count_list_outcomes(trials, COUNTRIES),
    }

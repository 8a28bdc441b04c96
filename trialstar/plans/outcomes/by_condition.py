"""Outcome analyses by normalized condition that supplement the report's top conditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    nvl2,
    when,
)

from trialstar.functions.aggregates import sum_where
from trialstar.functions.lists import COUNTRIES
from trialstar.functions.outcomes import is_abandoned, is_completed, percent
from trialstar.functions.trials import is_medical_condition
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import number_rows
from trialstar.operators.reshape import compute_once
from trialstar.plans.audits.repeats import duplicate_ids
from trialstar.plans.conditions.mapping import (
    SPELLING,
    condition_entries,
    with_condition_names,
)
from trialstar.plans.outcomes.sections import well_represented_conditions
from trialstar.plans.outcomes.tallies import (
    bridge_eligible_trials,
    count_condition_outcomes,
)
from trialstar.settings import DEFAULTS, Settings


def most_abandoned(
    trials: DataFrame, condition_map: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the well-represented medical conditions by their number of abandoned trials."""
    conditions = well_represented_conditions(
        count_condition_outcomes(trials, condition_map), trials.count(), settings
    )
    ranked = number_rows(conditions, [desc("abandoned"), "label"], "sort_order")
    total_abandoned = ranked.agg(F.sum("abandoned")).scalar()
    return ranked.select(
        col("label").alias("condition_name"),
        "total",
        "abandoned",
        percent("abandoned", "total").alias("a_pct"),
        percent("abandoned", total_abandoned).alias("abandoned_share_pct"),
        "sort_order",
    )


def distinct_trial_outcomes(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Count outcomes per condition over distinct trials, ignoring repeated listings.

    A trial with conflicting records can count as both completed and abandoned.
    """
    name_col = "condition_name"
    # Aggregate by trial and by spelling in one pass; the key outside a row's grouping set is null.
    grouped = (
        condition_entries(bridge_eligible_trials(trials), condition_map)
        .groupingSets(
            [[name_col, "nct_id"], [name_col, SPELLING]], name_col, "nct_id", SPELLING
        )
        .agg(count("*").alias("entries"), *_any_outcome())
    )
    return grouped.groupBy(
        name_col, is_medical_condition(name_col).alias("is_medical_condition")
    ).agg(
        sum_where(col("nct_id").isNull(), "entries").alias("n_entries"),
        count(SPELLING).alias("n_spellings"),
        *_count_trials(),
    )


def outcomes_by_country(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Count distinct trial outcomes for each condition and country listed on the same record.

    Trials with a single record are aggregated directly. Only the few with duplicate records keep
    their ID in the shuffle key, so that each can be counted once across its records.
    """
    duplicates = duplicate_ids(trials).select(
        "nct_id", col("nct_id").alias("repeated_id")
    )
    records = bridge_eligible_trials(trials).select(
        "nct_id", "overall_status", "conditions", "countries"
    )
    normalized = with_condition_names(
        lookup(records, duplicates, "nct_id"), condition_map
    )
    counts = {
        "n_trials": count("*"),
        "completed": count_if(is_completed()),
        "abandoned": count_if(is_abandoned()),
    }
    return (
        compute_once(normalized, hosts=COUNTRIES.values(), names=col("conditions"))
        .withColumn("condition_name", explode("names"))
        .withColumn("country_name", explode("hosts"))
        .groupBy("condition_name", "country_name", "repeated_id")
        .agg(*(expr.alias(name) for name, expr in counts.items()))
        .groupBy("condition_name", "country_name")
        .agg(
            *(F.sum(nvl2("repeated_id", least(c, lit(1)), c)).alias(c) for c in counts)
        )
    )


def _any_outcome() -> list[Column]:
    return [
        bool_or(is_completed()).alias("completed"),
        bool_or(is_abandoned()).alias("abandoned"),
    ]


def _count_trials() -> list[Column]:
    return [
        count("nct_id").alias("n_trials"),
        *(
            count(when(col(outcome), col("nct_id"))).alias(outcome)
            for outcome in ("completed", "abandoned")
        ),
    ]

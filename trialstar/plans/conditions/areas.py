"""Clustering of conditions into therapeutic areas by shared keywords or trial co-occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    lower,
    nvl2,
    zeroifnull,
)

from trialstar.functions.aggregates import top_by
from trialstar.functions.lists import KEYWORDS
from trialstar.functions.outcomes import (
    has_status,
    is_abandoned,
    is_completed,
    outcome_rates,
)
from trialstar.functions.trials import has_id, is_medical_condition
from trialstar.operators.checkpoints import Measured, checkpoint, measure
from trialstar.operators.communities import find_communities
from trialstar.operators.lookup import lookup
from trialstar.operators.reshape import explode_entries, union_all
from trialstar.plans.conditions.mapping import condition_entries
from trialstar.vocabulary import NONE_LABEL

NAME = "condition_name"


def condition_mentions(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Return the medical conditions of each trial that has an ID and status, with its keywords."""
    valid_trials = trials.where(has_id() & has_status()).select(
        "nct_id",
        "conditions",
        lower("keywords").alias("keywords"),
        is_completed().alias("is_completed"),
        is_abandoned().alias("is_abandoned"),
    )
    entries = condition_entries(valid_trials, condition_map).where(
        is_medical_condition(NAME)
    )
    return checkpoint(
        entries.select("nct_id", NAME, "keywords", "is_completed", "is_abandoned")
    )


def assign_areas(mentions: DataFrame, min_keywords: int = 6) -> DataFrame:
    """Assign each condition to an ``area``, labelled with one of the area's keywords.

    Areas are keyword communities detected by label propagation, so their number depends on the
    data. A condition is assigned by a weighted vote of its keywords. Without any votes, it falls
    back to the area of its co-occurring conditions, and then to the area ``(none)``.

    Args:
        mentions: The result of :func:`condition_mentions`.
        min_keywords: Smaller communities merge into their most strongly connected neighbor, if any.

    Returns:
        ``condition_name``, ``area`` and the ``evidence``: 'keywords', 'trials' or 'none'.
    """
    condition_keywords = measure(
        explode_entries(mentions, KEYWORDS, "keyword")
        .groupBy(NAME, "keyword")
        .agg(count("*").alias("uses")),
        uses=zeroifnull(F.sum("uses")),
    )
    # Down-weight common keywords: they are uninformative and would merge all areas into one.
    idf = log(condition_keywords.figures["uses"] / F.sum("uses"))
    keywords = measure(
        condition_keywords.frame.groupBy("keyword")
        .agg((1 + floor(100 * idf * idf)).alias("weight"))
        .withColumn("area", col("keyword"))
    )
    nodes = keywords.frame.selectExpr("keyword AS node", "weight")
    communities = find_communities(
        nodes, _keyword_edges(condition_keywords.frame, keywords), min_keywords
    )
    keyword_areas = communities.withColumnsRenamed(
        {"node": "keyword", "community": "area"}
    )
    areas_by_keywords = _condition_areas(condition_keywords.frame, keyword_areas)
    areas_by_trials = _cooccurrence_areas(mentions, areas_by_keywords)
    return union_all(
        [
            areas_by_keywords.frame.withColumn("evidence", lit("keywords")),
            areas_by_trials.withColumn(
                "evidence", nvl2("area", lit("trials"), lit("none"))
            ),
        ]
    ).fillna({"area": NONE_LABEL})


def area_outcomes(mentions: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate outcomes over each area's distinct trials, and add its most studied condition."""
    area_mentions = lookup(mentions, areas.select(NAME, "area"), NAME)
    condition_stats = (
        area_mentions.groupBy("area", NAME)
        .count()
        .groupBy("area")
        .agg(
            top_by(NAME, "count").alias("leading_condition"),
            count("*").alias("n_conditions"),
        )
    )
    outcomes = (
        area_mentions.groupBy("area", "nct_id")
        .agg(*(bool_or(flag).alias(flag) for flag in ("is_completed", "is_abandoned")))
        .groupBy("area")
        .agg(
            count("*").alias("n_trials"),
            count_if("is_completed").alias("completed"),
            count_if("is_abandoned").alias("abandoned"),
        )
    )
    return condition_stats.join(outcomes, "area").withColumns(outcome_rates("n_trials"))


def _keyword_edges(condition_keywords: DataFrame, keywords: Measured) -> DataFrame:
    """Build edges from a condition's keywords to its highest-weighted one, instead of all pairs."""
    edges = lookup(
        condition_keywords, _condition_areas(condition_keywords, keywords), NAME
    )
    return edges.selectExpr("keyword AS a", "area AS b", "uses AS strength")


def _condition_areas(
    condition_keywords: DataFrame, keywords: DataFrame | Measured
) -> Measured:
    """Assign an area by weighted vote to each condition that has any of ``keywords``."""
    votes = lookup(condition_keywords, keywords, "keyword").dropna(subset="area")
    return measure(_weighted_vote(votes, NAME, col("uses") * col("weight")))


def _cooccurrence_areas(mentions: DataFrame, assigned: Measured) -> DataFrame:
    """Give each condition missing from ``assigned`` the most common area of its trials, or null."""
    area_mentions = lookup(mentions.select("nct_id", NAME), assigned, NAME)
    has_area = col("area").isNotNull()
    unassigned = checkpoint(area_mentions.where(~has_area).drop("area"))
    trial_ids = unassigned.select("nct_id").distinct()
    cooccurring = lookup(
        area_mentions.where(has_area), trial_ids, "nct_id", "left_semi"
    )
    votes = lookup(unassigned, _weighted_vote(cooccurring, "nct_id", lit(1)), "nct_id")
    return _weighted_vote(votes, NAME, has_area.cast("int"))


def _weighted_vote(votes: DataFrame, group_col: str, weight: Column) -> DataFrame:
    """Return the ``area`` with the highest total weight per group; ties go to the smallest name."""
    return (
        votes.groupBy(group_col, "area")
        .agg(F.sum(weight).alias("votes"))
        .groupBy(group_col)
        .agg(top_by("area", "votes").alias("area"))
    )

"""Detection of unmapped condition spellings and their likely normalized names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    length,
    lit,
    lower,
    min_by,
    struct,
)

from trialstar.functions.lists import CONDITIONS
from trialstar.functions.text import match_key, null_if_empty
from trialstar.functions.trials import has_id
from trialstar.operators.checkpoints import checkpoint, measure
from trialstar.operators.components import connected_components
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import number_rows
from trialstar.operators.reshape import explode_entries, union_all
from trialstar.operators.similarity import one_edit_links, edit_distance_join
from trialstar.operators.variants import canonical_spellings, spelling_variants
from trialstar.plans.conditions.mapping import SPELLING, TARGET, spelling_counts

# In shorter names, a single edit too often yields a different condition rather than a typo.
TYPO_MIN_LENGTH = 10


def curated_names(condition_map: DataFrame) -> DataFrame:
    """Return every name in the mapping with ``is_mapped`` (has a target) and ``is_target`` flags."""
    valid_mappings = condition_map.where(col(TARGET).isNotNull())
    unpivoted = valid_mappings.selectExpr(
        f"stack(2, {SPELLING}, true, {TARGET}, false) AS (name, as_key)"
    )
    return unpivoted.groupBy(col("name").alias(SPELLING)).agg(
        bool_or("as_key").alias("is_mapped"), bool_or(~col("as_key")).alias("is_target")
    )


def unmapped_queue(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Rank unmapped spellings for curation by descending trial count.

    Spellings that are already a mapping target need no curation and are ranked last.
    """
    entries = explode_entries(trials.where(has_id()), CONDITIONS, SPELLING)
    trial_counts = entries.groupBy(SPELLING).agg(
        count_distinct("nct_id").alias("n_trials")
    )
    unmapped = (
        lookup(trial_counts, curated_names(condition_map), SPELLING)
        .fillna(False)
        .where(~col("is_mapped"))
        .select(SPELLING, "n_trials", "is_target")
    )
    return number_rows(
        unmapped, ["is_target", desc("n_trials"), SPELLING], "queue_order"
    )


def suggest_mappings(trials: DataFrame) -> DataFrame:
    """Map spellings that differ only in case, spacing or punctuation to the most frequent one."""
    variants = spelling_variants(
        explode_entries(trials, CONDITIONS, SPELLING), SPELLING
    )
    return variants.withColumnsRenamed(
        {"variant": SPELLING, "canonical": TARGET, "variant_uses": "raw_uses"}
    )


def nearest_targets(
    trials: DataFrame, condition_map: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each spelling missing from the mapping to its nearest target by edit distance.

    Matching is case-insensitive. ``n_nearest`` above 1 indicates a tie between several targets.
    """
    spellings = (
        explode_entries(trials, CONDITIONS, SPELLING).select(SPELLING).distinct()
    )
    unmapped = lookup(spellings, curated_names(condition_map), SPELLING, "left_anti")
    targets = condition_map.select(TARGET).dropna().distinct()
    candidates = edit_distance_join(
        unmapped.withColumn("probe", lower(SPELLING)),
        targets.withColumn("target", lower(TARGET)),
        max_distance,
    )
    return (
        candidates.groupBy(SPELLING, "distance")
        .agg(F.min(TARGET).alias(TARGET), count("*").alias("n_nearest"))
        .groupBy(SPELLING)
        .agg(
            min_by(struct(TARGET, "distance", "n_nearest"), "distance").alias("nearest")
        )
        .select(SPELLING, "nearest.*")
    )


def variant_clusters(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Cluster spellings into connected components over curated, punctuation and typo links.

    Spellings with the same match key share a graph node, so punctuation variants need no edges.
    Each cluster is named after its most frequent spelling.
    """
    # A name with no letters or digits is its own node; it cannot collide with a match key.
    node = coalesce(null_if_empty("match_key"), SPELLING)
    keyed = spelling_counts(trials).withColumn("match_key", match_key(SPELLING))
    spellings = checkpoint(keyed).withColumn("node", node)

    long_keys = spellings.where(length("match_key") >= TYPO_MIN_LENGTH)
    typo_edges = one_edit_links(long_keys.select(col("node").alias("text")).distinct())
    components = connected_components(
        union_all([typo_edges, _curated_links(spellings, condition_map)])
    )

    members = lookup(spellings, components, "node")
    members = checkpoint(
        members.select(SPELLING, "uses", coalesce("component", "node").alias("cluster"))
    )
    return lookup(
        members, canonical_spellings(members, SPELLING, "cluster"), "cluster"
    ).select(
        SPELLING,
        coalesce("canonical", SPELLING).alias("cluster_name"),
        coalesce("n_members", lit(1)).alias("cluster_size"),
    )


def _curated_links(spellings: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Build an edge for each mapping row whose key and target both appear in ``spellings``."""
    curated_spellings = lookup(
        spellings, curated_names(condition_map), SPELLING, "left_semi"
    )
    nodes = measure(curated_spellings.select(SPELLING, "node"))
    edges = condition_map
    for join_key, endpoint_col in ((SPELLING, "a"), (TARGET, "b")):
        endpoints = nodes.select(
            col(SPELLING).alias(join_key), col("node").alias(endpoint_col)
        )
        edges = lookup(edges, endpoints, join_key, "inner")
    return edges.select("a", "b")

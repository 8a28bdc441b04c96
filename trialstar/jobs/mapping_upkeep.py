"""Merge automated proposals into the curated mapping and report the impact on outcome counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trialstar.functions.aggregates import sum_where
from trialstar.functions.lists import CONDITIONS
from trialstar.functions.outcomes import COUNT_COLUMNS
from trialstar.jobs.warehouse import TARGETS
from trialstar.operators.checkpoints import checkpoint
from trialstar.operators.lookup import lookup
from trialstar.operators.reshape import explode_entries
from trialstar.plans.conditions.curation import curated_names, suggest_mappings
from trialstar.plans.conditions.mapping import (
    SPELLING,
    TARGET,
    chosen_targets,
    normalize,
)
from trialstar.plans.outcomes.tallies import bridge_eligible_trials, tally
from trialstar.plans.star.bridges import CONDITION_BRIDGE
from trialstar.plans.star.dimensions import condition_dimension, normalized_conditions
from trialstar.plans.star.models import INTERMEDIATE
from trialstar.session import run_concurrently
from trialstar.sources.catalog import Schema
from trialstar.sources.mapping_csv import write_mapping_csv
from trialstar.sources.tables import write_table


def apply_proposals(
    raw: DataFrame, condition_map: DataFrame, target_schema: Schema, output_dir: str
) -> DataFrame:
    """Extend the mapping, and use it to rebuild the three condition models in ``target_schema``.

    Curated mappings take precedence: a proposal is declined if its spelling is already a mapping
    source or target. An accepted spelling maps to the current normalized name of its canonical
    spelling, which prevents chained mappings.
    Writes ``extended_mapping_csv``, ``declined_proposals`` and ``moved_counts`` to ``output_dir``.

    Returns:
        The ``moved_counts`` table: each condition's outcome counts before and after the change.
    """
    proposals = checkpoint(
        lookup(suggest_mappings(raw), curated_names(condition_map), SPELLING)
    )
    is_curated = col("is_mapped").isNotNull()
    accepted = (
        proposals.where(~is_curated).select(SPELLING, TARGET).toDF("variant", SPELLING)
    )
    new_mappings = normalize(accepted, condition_map, TARGET).select("variant", TARGET)
    extended_map = checkpoint(chosen_targets(condition_map).union(new_mappings))
    count_comparison, *_ = run_concurrently(
        target_schema.spark,
        lambda: write_table(
            _compare_condition_counts(raw, condition_map, extended_map),
            output_dir,
            "moved_counts",
        ),
        lambda: write_table(
            proposals.where(is_curated), output_dir, "declined_proposals"
        ),
        lambda: write_mapping_csv(extended_map, output_dir, "extended_mapping_csv"),
        lambda: _rebuild_conditions(
            raw, target_schema.replace_table(TARGETS, extended_map), target_schema
        ),
    )
    return count_comparison


def _rebuild_conditions(
    raw: DataFrame, condition_map: DataFrame, target_schema: Schema
) -> None:
    normalized = target_schema.replace_table(
        INTERMEDIATE, normalized_conditions(raw, condition_map)
    )
    dimension = condition_dimension(normalized)
    run_concurrently(
        target_schema.spark,
        lambda: target_schema.replace_table(
            CONDITION_BRIDGE.dimension, dimension.frame
        ),
        lambda: target_schema.replace_table(
            CONDITION_BRIDGE.name, CONDITION_BRIDGE.build(raw, dimension)
        ),
    )


def _compare_condition_counts(
    raw: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Compare outcome counts under two mappings, aggregating by spelling once before applying them."""
    entries = explode_entries(bridge_eligible_trials(raw), CONDITIONS, SPELLING)
    counts = tally(entries, col(SPELLING)).withColumnRenamed("label", SPELLING)
    sides = ["before", "after"]
    normalized = normalize(normalize(counts, old_map, "before"), new_map, "after")
    agg_exprs = (
        sum_where(col("side") == side, count_col).alias(f"{count_col}_{side}")
        for side in sides
        for count_col in COUNT_COLUMNS
    )
    unpivoted = normalized.unpivot(list(COUNT_COLUMNS), sides, "side", "condition_name")
    return unpivoted.groupBy("condition_name").agg(*agg_exprs)

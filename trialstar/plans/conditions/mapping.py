"""The curated mapping from raw condition spellings to the normalized names used in reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from trialstar.functions.lists import CONDITIONS
from trialstar.functions.text import trim_spaces
from trialstar.operators.chains import find_terminal_nodes
from trialstar.operators.lookup import lookup, map_array_elements
from trialstar.operators.reshape import explode_entries

SPELLING = "condition_name_raw"
TARGET = "condition_name_normalized"


def chosen_targets(condition_map: DataFrame) -> DataFrame:
    """Keep the smallest target per spelling so that duplicate keys cannot cause join fan-out."""
    valid_mappings = condition_map.dropna(subset=[SPELLING, TARGET])
    return valid_mappings.groupBy(SPELLING).agg(F.min(TARGET).alias(TARGET))


def normalize(
    rows: DataFrame, condition_map: DataFrame, name: str = "condition_name"
) -> DataFrame:
    """Add column ``name`` with the spelling's target (one hop only), or the spelling if unmapped."""
    targets = chosen_targets(condition_map).withColumnRenamed(TARGET, name)
    return lookup(rows, targets, SPELLING).withColumn(name, coalesce(name, SPELLING))


def condition_entries(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Explode records into one row per condition, with its spelling and ``condition_name``."""
    return normalize(explode_entries(trials, CONDITIONS, SPELLING), condition_map)


def with_condition_names(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Replace each record's ``conditions`` with an array of its distinct normalized names."""
    parsed = trials.withColumn(CONDITIONS.name, CONDITIONS.entries())
    return map_array_elements(parsed, CONDITIONS.name, chosen_targets(condition_map))


def spelling_counts(trials: DataFrame) -> DataFrame:
    """Return each spelling with its number of occurrences as ``uses``."""
    entries = explode_entries(trials, CONDITIONS, SPELLING)
    return entries.groupBy(SPELLING).agg(count("*").alias("uses"))


def audit_mapping(condition_map: DataFrame) -> DataFrame:
    """Return one row per mapping key with its selected target and data quality flags.

    A padded key can never match a trimmed entry. A chained key has a target that itself maps to
    another name, so a single-hop lookup leaves two names for the same condition.
    """
    key_stats = (
        condition_map.where(col(SPELLING).isNotNull())
        .groupBy(SPELLING)
        .agg(
            F.min(TARGET).alias(TARGET),
            count("*").alias("map_rows"),
            count_distinct(TARGET).alias("n_targets"),
        )
    )
    remapped_names = (
        chosen_targets(condition_map)
        .where(col(SPELLING) != col(TARGET))
        .select(col(SPELLING).alias(TARGET), lit(True).alias("is_mapped_on"))
    )
    return lookup(key_stats, remapped_names, TARGET).select(
        *key_stats.columns,
        (col(SPELLING) != trim_spaces(SPELLING)).alias("is_padded"),
        col("is_mapped_on").isNotNull().alias("is_chained"),
    )


def resolve_chains(condition_map: DataFrame) -> DataFrame:
    """Resolve each key transitively to its final name, and flag keys that lead to a cycle."""
    terminal_nodes = find_terminal_nodes(
        chosen_targets(condition_map).toDF("node", "target")
    )
    return terminal_nodes.select(
        col("node").alias(SPELLING),
        col("end").alias("final_name"),
        "hops",
        col("end").isNull().alias("is_cyclic"),
    )

"""Condition name curation queries, each run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from trialstar.plans.conditions import areas, curation, mapping
from trialstar.sources.tables import read_table, read_tables


def unmapped_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curation queue: unmapped spellings ranked by descending trial count."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return curation.unmapped_queue(raw, condition_map)


def fuzzy_condition_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled, unmapped conditions to the nearest curated name within two edits."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return curation.nearest_targets(raw, condition_map)


def condition_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spellings of each condition using curated, punctuation and typo links."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return curation.variant_clusters(raw, condition_map)


def resolve_mapping_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mapping key to its final name, or flag it as leading to a cycle."""
    return mapping.resolve_chains(read_table(spark, data_dir, "condition_map"))


def therapeutic_area_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medical condition's therapeutic area and the evidence for the assignment."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    return areas.assign_areas(areas.condition_mentions(raw, condition_map))


def therapeutic_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by therapeutic area, deriving areas from shared keywords and trials."""
    raw, condition_map = read_tables(spark, data_dir, "raw_trials", "condition_map")
    mentions = areas.condition_mentions(raw, condition_map)
    return areas.area_outcomes(mentions, areas.assign_areas(mentions))

"""Detect the changes that incoming updates would make to the raw, bridge and dimension tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from trialstar.functions.lists import BRIDGED_LISTS
from trialstar.functions.trials import SPONSOR_KEY, has_id, has_sponsor, sponsor_name
from trialstar.operators.checkpoints import measure
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import first_per_key, number_rows
from trialstar.operators.reshape import explode_labelled, union_all
from trialstar.plans.star.dimensions import label_sponsors
from trialstar.schemas import RAW_COLUMNS

# Sort key for a trial's updates, oldest to newest. Arrival time is ignored.
UPDATE_ORDER = ("extracted_at", "update_id")

LINK_KEY = ("nct_id", "list_name", "item_value")

_SINGLE_VALUED_KEYS = ("nct_id", "overall_status", "lead_sponsor_class")


def newest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each trial, dropping updates without a trial ID."""
    return first_per_key(
        updates.where(has_id()), ["nct_id"], [*map(desc, UPDATE_ORDER)]
    )


def detect_changed_columns(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each updated trial as new, changed or unchanged, and list its changed columns.

    A column has changed if none of the trial's stored records has the latest update's value.
    """
    indexed_cols = list(enumerate(RAW_COLUMNS[1:]))
    new_values = struct(*RAW_COLUMNS[1:]).alias("new")
    latest = measure(newest_updates(updates).select("nct_id", "update_id", new_values))
    # A bitmask with one bit per column lets a trial's records be aggregated before the shuffle.
    equal_mask = " | ".join(
        f"if({name} <=> new.{name}, {1 << i}, 0)" for i, name in indexed_cols
    )
    matches = lookup(raw, latest, "nct_id", "inner").selectExpr(
        "nct_id", "update_id", f"{equal_mask} AS equal"
    )
    trial_masks = (
        union_all([matches, latest.frame.drop("new")])
        .groupBy("nct_id", "update_id")
        .agg(bit_or("equal").alias("equal"))
    )
    names_sql = ", ".join(
        f"if(equal & {1 << i} = 0, '{name}', NULL)" for i, name in indexed_cols
    )
    changed = expr(f"if(equal IS NULL, NULL, concat_ws(',', {names_sql}))")
    change_type = (
        when(changed.isNull(), "new")
        .when(changed == "", "unchanged")
        .otherwise("changed")
    )
    return trial_masks.select(
        "nct_id",
        "update_id",
        change_type.alias("verdict"),
        changed.alias("changed_columns"),
    )


def find_orphan_values(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Find keys and list values in any update that are missing from ``raw`` and its dimensions."""
    group_keys = ["column_name", "item_value"]
    checked_cols = [
        *_SINGLE_VALUED_KEYS,
        *(list_col.name for list_col in BRIDGED_LISTS),
    ]
    incoming = _explode_key_values(
        updates.select("update_id", *checked_cols).distinct(), keep=["update_id"]
    )
    # Categorical columns have low cardinality, so deduplicate them before exploding.
    categorical_cols = (
        "overall_status",
        "lead_sponsor_class",
        "phases",
        "intervention_types",
    )
    projections = (
        raw.select("nct_id", "conditions"),
        raw.select(*categorical_cols).distinct(),
        raw.select("countries").distinct(),
    )
    stored = union_all(map(_explode_key_values, projections)).withColumn(
        "is_stored", lit(True)
    )
    return (
        union_all([incoming, stored])
        .groupBy(*group_keys)
        .agg(
            count("update_id").alias("n_updates"),
            F.min("update_id").alias("first_update_id"),
            bool_or("is_stored").alias("is_stored"),
        )
        .where(col("is_stored").isNull())
        .drop("is_stored")
    )


def explode_trial_links(
    records: DataFrame, keep: Iterable[str] = ("nct_id",)
) -> DataFrame:
    """Explode each record with an ID into one row per distinct value of its four bridged lists."""
    arrays = {list_col.name: list_col.values() for list_col in BRIDGED_LISTS}
    return explode_labelled(records.where(has_id()), arrays, *LINK_KEY[1:], keep=keep)


def diff_links(links: DataFrame, records: DataFrame) -> DataFrame:
    """Return the links to ``add`` and ``remove`` to sync ``links`` with the lists in ``records``.

    Requires one record per trial. Trials absent from ``records`` are skipped and keep their links.
    """
    existing = lookup(links, records.select("nct_id"), "nct_id", "left_semi")
    existing = existing.withColumn("is_wanted", lit(False))
    incoming = explode_trial_links(records).withColumn("is_wanted", lit(True))
    only_incoming = bool_and("is_wanted")
    only_existing = ~bool_or("is_wanted")
    return (
        union_all([existing, incoming])
        .groupBy(*LINK_KEY)
        .agg(
            when(only_incoming, "add")
            .when(only_existing, "remove")
            .alias("change_type")
        )
        .where(col("change_type").isNotNull())
    )


def build_new_sponsor_rows(dim_sponsor: DataFrame, updates: DataFrame) -> DataFrame:
    """Build dimension rows for new sponsors, assigning the next surrogate keys in arrival order."""
    incoming_sponsors = (
        updates.where(has_sponsor())
        .groupBy("lead_sponsor_class", sponsor_name())
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    (max_id,) = dim_sponsor.agg(zeroifnull(F.max("sponsor_id"))).first()
    new_sponsors = incoming_sponsors.join(dim_sponsor, list(SPONSOR_KEY), "left_anti")
    sort_cols = ["first_landed_at", *SPONSOR_KEY]
    with_ids = number_rows(new_sponsors, sort_cols, "sponsor_id", start=max_id + 1)
    return label_sponsors(with_ids.select("sponsor_id", *SPONSOR_KEY))


def _explode_key_values(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    arrays = {name: F.array(name) for name in _SINGLE_VALUED_KEYS}
    arrays |= {list_col.name: list_col.values() for list_col in BRIDGED_LISTS}
    available_arrays = {
        name: array for name, array in arrays.items() if name in records.columns
    }
    exploded = explode_labelled(
        records, available_arrays, "column_name", "item_value", keep
    )
    return exploded.where(col("item_value") != "")

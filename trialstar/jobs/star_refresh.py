"""Incremental refresh of a stored star schema that preserves existing surrogate keys."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    lit,
    rank,
    struct,
    transform,
    when,
)

from trialstar.functions.trials import SPONSOR_KEY, has_id, has_sponsor, sponsor_name
from trialstar.jobs.incremental import split_by_arrival
from trialstar.operators.checkpoints import Measured, measure, staging
from trialstar.operators.ordering import number_rows
from trialstar.operators.reshape import explode_entries, union_all
from trialstar.plans.conditions.mapping import TARGET, normalize
from trialstar.plans.star import bridges, dimensions
from trialstar.plans.star.fact import trial_fact
from trialstar.plans.star.models import DIMENSION_KEYS, FACT, Models, build_models
from trialstar.plans.star.staging import stage_trials
from trialstar.plans.updates.changes import UPDATE_ORDER, newest_updates
from trialstar.schemas import DELIVERY_TYPES
from trialstar.session import run_concurrently
from trialstar.settings import DEFAULTS, Settings
from trialstar.sources.tables import write_table
from trialstar.sources.versioned import MergedTable, Versions

# Lineage columns for fact and bridge rows: the source update and the version that last wrote it.
_LINEAGE_TYPES = {name: DELIVERY_TYPES[name] for name in UPDATE_ORDER} | {"step": "int"}


class _DimensionIncrement(NamedTuple):
    """Specifies how to derive new dimension members from updates.

    Attributes:
        mentions: One row per update and referenced member, including the ``identity`` columns.
        identity: The dimension's natural key columns.
        described: Adds the remaining dimension attributes to new members.
        order: Tie-breaker columns for assigning keys to members that first landed at the same time.
    """

    mentions: DataFrame
    identity: tuple[str, ...]
    described: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]


class IncrementalStar:
    """A star schema with append-only dimensions, where only updated trials' rows are replaced.

    Each table applies a batch atomically and idempotently, so an interrupted batch can be
    completed by applying it again.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self._spark, self._settings = spark, settings
        self._dimensions = {
            name: Versions(spark, f"{output_dir}/{name}") for name in DIMENSION_KEYS
        }
        self._by_trial = {
            name: MergedTable(
                spark,
                f"{output_dir}/{name}",
                None,
                ["nct_id"],
                _get_latest_update_rows,
                _filter_update_rows,
            )
            for name in (FACT, *(bridge.name for bridge in bridges.BRIDGES))
        }

    def load(self, raw: DataFrame, condition_map: DataFrame) -> None:
        """Run the initial load of the marts from ``raw``, unless they already exist."""
        if all(
            table.next_number()
            for table in (self._dimensions | self._by_trial).values()
        ):
            return
        models = build_models(
            stage_trials(raw, self._settings), condition_map, settings=self._settings
        )
        null_lineage = {
            name: lit(None).cast(dtype) for name, dtype in _LINEAGE_TYPES.items()
        }
        run_concurrently(
            self._spark,
            *(
                partial(table.write, 0, models[name])
                for name, table in self._dimensions.items()
            ),
            *(
                partial(table.merge, 0, models[name].withColumns(null_lineage))
                for name, table in self._by_trial.items()
            ),
        )

    def apply(self, updates: DataFrame, condition_map: DataFrame) -> None:
        """Apply a batch of updates.

        New dimension members get surrogate keys in arrival order. Stale updates never overwrite
        newer rows.
        """
        increments = _build_dimension_increments(updates, condition_map)
        extend_tasks = (
            partial(self._extend, name, increment)
            for name, increment in increments.items()
        )
        dim_tables = dict(zip(increments, run_concurrently(self._spark, *extend_tasks)))
        with staging(stage_trials(newest_updates(updates), self._settings)) as latest:
            statuses = dim_tables["dim_status"]
            sponsors = dim_tables["dim_sponsor"]
            rows_by_table = {
                FACT: trial_fact(
                    latest, statuses, sponsors, self._settings, UPDATE_ORDER
                )
            }
            for bridge in bridges.BRIDGES:
                # A null-key tombstone row replaces a trial's links even if its new list is empty.
                links = bridge.build(latest, dim_tables[bridge.dimension], UPDATE_ORDER)
                rows_by_table[bridge.name] = union_all(
                    [links, latest.select("nct_id", *UPDATE_ORDER)]
                )
            run_concurrently(
                self._spark,
                *(partial(self._replace, *item) for item in rows_by_table.items()),
            )

    def read(self) -> Models:
        """Return the current state of all twelve marts."""
        tables = self._dimensions | self._by_trial
        dfs = run_concurrently(self._spark, *(table.read for table in tables.values()))
        marts = {name: df.drop(*_LINEAGE_TYPES) for name, df in zip(tables, dfs)}
        return marts | {
            b.name: marts[b.name].dropna(subset=b.key) for b in bridges.BRIDGES
        }

    def _extend(self, name: str, increment: _DimensionIncrement) -> Measured:
        table = self._dimensions[name]
        surrogate_key = DIMENSION_KEYS[name]
        existing = measure(table.read())
        incoming = increment.mentions.groupBy(*increment.identity).agg(
            F.min("landed_at").alias("landed_at")
        )
        join_condition = [
            incoming[column].eqNullSafe(existing.frame[column])
            for column in increment.identity
        ]
        new_members = measure(
            incoming.join(existing.frame, join_condition, "left_anti")
        )
        if not new_members.n_rows:
            return existing
        order_by = ["landed_at", *map(asc_nulls_last, increment.order)]
        new_rows = number_rows(
            increment.described(new_members.frame),
            order_by,
            surrogate_key,
            start=existing.n_rows + 1,
        )
        table.write(table.next_number(), new_rows.select(*existing.frame.columns))
        return measure(table.read())

    def _replace(self, name: str, rows: DataFrame) -> None:
        version = self._by_trial[name].next_number()
        self._by_trial[name].merge(version, rows.withColumn("step", lit(version)))


def refresh_star(
    raw: DataFrame,
    updates: DataFrame,
    condition_map: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    n_batches: int = 2,
) -> Models:
    """Apply the updates to the marts in ``output_dir`` in arrival order, and return the marts.

    The marts are initialized from ``raw`` if they do not exist. Updates with no trial ID are
    written to ``updates_without_id``.
    """
    star = IncrementalStar(raw.sparkSession, output_dir, settings)
    run_concurrently(
        raw.sparkSession,
        lambda: star.load(raw, condition_map),
        lambda: write_table(updates.where(~has_id()), output_dir, "updates_without_id"),
    )
    for batch in split_by_arrival(updates, n_batches):
        star.apply(batch, condition_map)
    return star.read()


def summarize_keys_by_trial(marts: Models) -> DataFrame:
    """Summarize each trial's fact row count, outcomes and foreign keys to validate a refresh.

    Keys are pre-aggregated into counts before they are collected, so each trial holds only one
    entry per distinct dimension member until the output lists are built.
    """
    table_by_key = {"status_id": FACT, "sponsor_id": FACT} | {
        b.key: b.name for b in bridges.BRIDGES
    }
    foreign_keys = union_all(
        marts[table].select("nct_id", lit(key).alias("key"), col(key).alias("id"))
        for key, table in table_by_key.items()
    )
    count_predicates = {
        "fact_rows": lit(True),
        "completed": "is_completed",
        "abandoned": "is_abandoned",
    }
    trials = marts[FACT].groupBy("nct_id")
    outcomes = trials.agg(
        *(
            count_if(predicate).alias(name)
            for name, predicate in count_predicates.items()
        )
    )

    def concat_sorted_ids(key: str) -> Column:
        members = array_sort(
            collect_list(when(col("key") == key, struct("id", "count")))
        )
        repeated_ids = transform(
            members, lambda m: array_repeat(m["id"], m["count"].cast("int"))
        )
        return array_join(flatten(repeated_ids), ",").alias(f"{key}s")

    key_counts = foreign_keys.groupBy("nct_id", "key", "id").count()
    return outcomes.join(
        key_counts.groupBy("nct_id").agg(*map(concat_sorted_ids, table_by_key)),
        "nct_id",
    )


def _build_dimension_increments(
    updates: DataFrame, condition_map: DataFrame
) -> dict[str, _DimensionIncrement]:
    def build_list_increment(
        bridge: bridges.Bridge, add_attributes: Callable, *sort_prefix: str
    ) -> tuple[str, _DimensionIncrement]:
        entry_col = bridge.entry or bridge.label
        exploded = explode_entries(updates, bridge.listed, entry_col)
        return bridge.dimension, _DimensionIncrement(
            exploded, (entry_col,), add_attributes, (*sort_prefix, entry_col)
        )

    status_key = ("status_code",)
    statuses = updates.withColumnRenamed("overall_status", *status_key)
    sponsors = updates.where(has_sponsor()).select("*", sponsor_name())
    normalize_conditions = partial(normalize, condition_map=condition_map, name=TARGET)
    return dict(
        [
            (
                "dim_status",
                _DimensionIncrement(
                    statuses, status_key, dimensions.label_statuses, status_key
                ),
            ),
            (
                "dim_sponsor",
                _DimensionIncrement(
                    sponsors, SPONSOR_KEY, dimensions.label_sponsors, SPONSOR_KEY
                ),
            ),
            build_list_increment(bridges.PHASE_BRIDGE, dimensions.label_phases),
            build_list_increment(
                bridges.CONDITION_BRIDGE, normalize_conditions, TARGET
            ),
            build_list_increment(bridges.COUNTRY_BRIDGE, lambda members: members),
            build_list_increment(bridges.INTERVENTION_BRIDGE, lambda members: members),
        ]
    )


def _filter_update_rows(rows: DataFrame) -> DataFrame:
    """Exclude initial-load rows from conflict resolution, since any update supersedes them."""
    return rows.where(col("update_id").isNotNull())


def _get_latest_update_rows(rows: DataFrame) -> DataFrame:
    """Return all rows of each trial's latest update, from the last version that wrote it."""
    recency_rank = rank().over(
        Window.partitionBy("nct_id").orderBy(*map(desc, _LINEAGE_TYPES))
    )
    return rows.withColumn("age", recency_rank).where("age = 1").drop("age")

"""Incremental updates of stored tables from re-extracted records, avoiding a full reload."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from trialstar.functions.lists import BRIDGED_LISTS
from trialstar.functions.trials import has_id
from trialstar.jobs.ingest import RAW_TABLE
from trialstar.operators.checkpoints import checkpoint
from trialstar.operators.reshape import union_all
from trialstar.plans.star.dimensions import sponsor_dimension
from trialstar.plans.updates import changes
from trialstar.plans.updates.changes import LINK_KEY, UPDATE_ORDER
from trialstar.plans.updates.history import build_status_periods
from trialstar.schemas import RAW_COLUMNS, RAW_TYPES, to_ddl
from trialstar.session import run_concurrently
from trialstar.sources.catalog import Schema
from trialstar.sources.tables import write_table
from trialstar.sources.versioned import MergedTable, Versions


class CurrentTrialsTable:
    """A stored raw table in which each trial's latest update replaces all its earlier records."""

    _SCHEMA = f"{to_ddl(RAW_TYPES)}, extracted_at timestamp_ntz, update_id bigint, change_type string"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = f"{output_dir}/current_trials"
        self._table = MergedTable(
            spark, path, self._SCHEMA, ["nct_id"], self._resolve, self._prune
        )

    def load(self, raw: DataFrame) -> None:
        """Run the initial load from ``raw``, unless the table already exists."""
        initial_metadata = {
            "extracted_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
            "change_type": lit("kept"),
        }
        self._table.merge(0, raw.withColumns(initial_metadata))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. The merge is idempotent and independent of batch order."""
        latest = changes.newest_updates(updates).select(
            *RAW_COLUMNS, *UPDATE_ORDER, lit("inserted").alias("change_type")
        )
        self._table.merge(self._table.next_number(), latest)

    def read(self) -> DataFrame:
        """Return records with ``update_id`` and ``change_type`` ('kept', 'updated' or 'inserted')."""
        return self._table.read().drop("extracted_at")

    def publish(self, raw_schema: Schema) -> DataFrame:
        """Replace the raw table with the current records, and return it."""
        if not self._table.next_number():
            raise ValueError(
                "nothing has been loaded here, so there is nothing to publish"
            )
        return raw_schema.replace_table(RAW_TABLE, self.read().select(*RAW_COLUMNS))

    @staticmethod
    def _prune(df: DataFrame) -> DataFrame:
        """Prune initial-load rows to their key and change type, since any update supersedes them."""
        is_initial_load = col("change_type") == "kept"
        initial_keys = df.where(is_initial_load).select("nct_id", "change_type")
        return union_all([df.where(~is_initial_load), initial_keys])

    @staticmethod
    def _resolve(df: DataFrame) -> DataFrame:
        latest = max_by(struct(*RAW_COLUMNS, *UPDATE_ORDER), struct(*UPDATE_ORDER))
        in_initial_load = bool_or(col("change_type") != "inserted")
        change_type = (
            when(in_initial_load, "updated").otherwise("inserted").alias("change_type")
        )
        merged = df.groupBy("nct_id").agg(latest.alias("newest"), change_type)
        return merged.select("newest.*", "change_type")


class TrialLinksTable:
    """Stores links between trials and list column values, and tracks their source updates."""

    _SCHEMA = "nct_id string, list_name string, item_value string, is_linked boolean, step int"
    _SOURCE_SCHEMA = "nct_id string, extracted_at timestamp_ntz, update_id bigint"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = MergedTable(
            spark, f"{output_dir}/trial_links", self._SCHEMA, ["nct_id"], self._resolve
        )
        path = f"{output_dir}/linked_updates"
        self._sources = MergedTable(
            spark, path, self._SOURCE_SCHEMA, ["nct_id"], changes.newest_updates
        )

    def load(self, raw: DataFrame) -> None:
        """Load the distinct links from ``raw``, unless the table already exists."""
        trial_lists = raw.where(has_id()).select(
            "nct_id", *(list_col.name for list_col in BRIDGED_LISTS)
        )
        self._table.load_exploded(trial_lists, self._loaded_links)

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Apply and return the link changes from ``updates``, ignoring stale late-arriving updates."""
        update_key = ["nct_id", *UPDATE_ORDER]
        trial_lists = updates.select(
            *update_key, *(list_col.name for list_col in BRIDGED_LISTS)
        )
        version = self._sources.next_number()
        latest = checkpoint(changes.newest_updates(trial_lists))
        if version:
            candidates = union_all(
                [self._sources.rows_before(version, latest), latest.select(*update_key)]
            )
            latest = checkpoint(
                latest.join(changes.newest_updates(candidates), update_key, "left_semi")
            )
        # Already recorded updates still pass the semi join, so a rerun recovers from a failure here.
        self._sources.merge(version, latest.select(*update_key))
        link_changes = checkpoint(changes.diff_links(self.read(), latest))
        self.apply(link_changes)
        return link_changes

    def apply(self, link_changes: DataFrame) -> None:
        """Apply link additions and removals idempotently."""
        version = self._table.next_number()
        state_cols = {"is_linked": col("change_type") == "add", "step": lit(version)}
        self._table.merge(
            version, link_changes.withColumns(state_cols).drop("change_type")
        )

    def read(self) -> DataFrame:
        """Return the currently active links."""
        return self._table.read().where("is_linked").select(*LINK_KEY)

    @staticmethod
    def _loaded_links(records: DataFrame, keep_cols: list[str]) -> DataFrame:
        links = changes.explode_trial_links(records, keep_cols)
        return links.withColumns({"is_linked": lit(True), "step": lit(0)})

    @staticmethod
    def _resolve(df: DataFrame) -> DataFrame:
        latest_state = [
            max_by("is_linked", "step").alias("is_linked"),
            F.max("step").alias("step"),
        ]
        return df.groupBy(*LINK_KEY).agg(*latest_state).where("is_linked")


def upsert(
    raw: DataFrame, updates: DataFrame, output_dir: str, n_batches: int = 3
) -> DataFrame:
    """Upsert the updates into ``current_trials`` in arrival order, and return that table.

    The table is initialized from ``raw`` if it does not exist. Updates with no trial ID are
    written to ``updates_without_id``.
    """
    table = CurrentTrialsTable(raw.sparkSession, output_dir)
    run_concurrently(
        raw.sparkSession,
        lambda: table.load(raw),
        lambda: write_table(updates.where(~has_id()), output_dir, "updates_without_id"),
    )
    for batch in split_by_arrival(updates, n_batches):
        table.merge(batch)
    return table.read()


def split_by_arrival(updates: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split the updates into ``n_batches`` equal ``landed_at`` intervals, earliest first."""
    landed_at = col("landed_at")
    min_ts, max_ts = updates.agg(F.min(landed_at), F.max(landed_at)).first()
    if min_ts is None:
        return
    interval = (max_ts - min_ts) // n_batches + timedelta(microseconds=1)
    bounds = [
        lit(str(min_ts + i * interval)).cast("timestamp_ntz")
        for i in range(n_batches + 1)
    ]
    for start, end in zip(bounds, bounds[1:]):
        yield updates.where((landed_at >= start) & (landed_at < end))


def refresh_links(raw: DataFrame, updates: DataFrame, output_dir: str) -> DataFrame:
    """Sync ``trial_links`` with each trial's latest update, and return the link changes.

    The table is initialized from ``raw`` if it does not exist.
    """
    links = TrialLinksTable(raw.sparkSession, output_dir)
    links.load(raw)
    return links.refresh(updates)


def extend_sponsors(raw: DataFrame, updates: DataFrame, output_dir: str) -> DataFrame:
    """Append new sponsors to the stored ``dim_sponsor``, preserving existing surrogate keys.

    The dimension is initialized from ``raw`` if it does not exist.

    Returns:
        The dimension, with ``is_new`` flagging the sponsors added by updates.
    """
    schema = (
        "sponsor_id bigint, lead_sponsor_class string, sponsor_name string, "
        "sponsor_class_label string, is_new boolean"
    )
    dimension = Versions(raw.sparkSession, f"{output_dir}/dim_sponsor", schema)
    if not dimension.numbers():
        dimension.write(
            0, sponsor_dimension(raw).frame.withColumn("is_new", lit(False))
        )
    new_sponsors = changes.build_new_sponsor_rows(dimension.read(), updates)
    if not new_sponsors.isEmpty():
        dimension.write(
            dimension.next_number(), new_sponsors.withColumn("is_new", lit(True))
        )
    return dimension.read()


def rebuild_status_history(updates: DataFrame, output_dir: str) -> DataFrame:
    """Fully rebuild and return ``status_history``, as a late-arriving update can split any period."""
    return write_table(build_status_periods(updates), output_dir, "status_history")

"""Deduplication of updates across micro-batches without scanning the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, to_date, unix_date

from trialstar.operators.checkpoints import measure
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import first_per_key
from trialstar.sources.versioned import Versions


class SeenUpdateStore:
    """Stores the IDs of all processed updates, sorted by extraction date.

    Compaction follows a binary counter scheme: every second version includes the previous one,
    every fourth the previous three, and so on. A million batches therefore span at most twenty
    directories, where file statistics enable data skipping for days and IDs outside the batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ids = Versions(spark, path, "day int, update_id bigint")

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the earliest row per ``update_id``, excluding IDs seen before ``batch_id``."""
        if batch_id:
            batch_df = lookup(
                batch_df, self._repeats(batch_df, batch_id), "update_id", "left_anti"
            )
        return first_per_key(batch_df, ["update_id"], ["landed_at"])

    def add(self, updates_df: DataFrame, batch_id: int) -> None:
        """Idempotently record the IDs of the deduplicated updates for ``batch_id``."""
        versions_to_compact = set(_get_versions_before(batch_id)) - set(
            _get_versions_before(batch_id + 1)
        )
        ids_df = self._ids.read(sorted(versions_to_compact)).unionByName(
            _select_ids_with_day(updates_df)
        )
        self._ids.write(batch_id, ids_df.orderBy("day", "update_id"))

    def before(self, batch_id: int) -> DataFrame:
        """Return the update IDs from all batches before ``batch_id``."""
        return self._ids.read(_get_versions_before(batch_id))

    def _repeats(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        update_id = col("update_id")
        bounds = {
            "days": collect_set("day"),
            "low": F.min(update_id),
            "high": F.max(update_id),
        }
        incoming_ids = measure(_select_ids_with_day(batch_df).distinct(), **bounds)
        days, min_id, max_id = incoming_ids.figures.values()
        candidates_df = self.before(batch_id).where(
            col("day").isin(days) & update_id.between(min_id, max_id)
        )
        return lookup(
            candidates_df.select(update_id), incoming_ids, "update_id", "left_semi"
        )


def _get_versions_before(batch_id: int) -> list[int]:
    """Return the versions covering all earlier batches, one per set bit in ``batch_id``."""
    return (
        [batch_id - 1, *_get_versions_before(batch_id & (batch_id - 1))]
        if batch_id
        else []
    )


def _select_ids_with_day(updates_df: DataFrame) -> DataFrame:
    return updates_df.select(
        unix_date(to_date("extracted_at")).alias("day"), "update_id"
    )

"""Incremental aggregates over each trial's latest update, with retraction of superseded rows."""

from abc import abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from trialstar.functions.aggregates import sums
from trialstar.functions.outcomes import has_status, is_abandoned, is_completed
from trialstar.operators.checkpoints import checkpoint
from trialstar.operators.reshape import union_all
from trialstar.plans.conditions.mapping import condition_entries
from trialstar.plans.updates.changes import UPDATE_ORDER, newest_updates
from trialstar.schemas import DELIVERY_TYPES, RAW_TYPES, TABLE_SCHEMAS, to_ddl
from trialstar.session import run_concurrently
from trialstar.sources.versioned import MergedTable, Versions
from trialstar.streaming.job import StreamingJob


class RunningTotals(StreamingJob):
    """Maintains the latest update per trial in ``trials`` and a ``totals`` snapshot per batch.

    Only trials in the current batch are re-aggregated: their previous contributions are retracted
    and their current ones are added.
    """

    # Set by subclasses: the raw input columns, the grouping column, and the measures to sum in
    # addition to ``n_trials``.
    inputs: tuple[str, ...]
    group: str
    amounts: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._columns = ("nct_id", *UPDATE_ORDER, *self.inputs)
        self._summed = ("n_trials", *self.amounts)
        state_schema = to_ddl(
            {name: (DELIVERY_TYPES | RAW_TYPES)[name] for name in self._columns}
        )
        totals_schema = to_ddl(
            {self.group: "string"} | dict.fromkeys(self._summed, "bigint")
        )
        self.trials = MergedTable(
            spark, f"{self.folder}/trials", state_schema, ["nct_id"], newest_updates
        )
        self.totals = Versions(spark, f"{self.folder}/totals", totals_schema)

    @abstractmethod
    def contributions(self, trials_df: DataFrame) -> DataFrame:
        """Return each trial's contribution per group: ``sign``, grouping column and measures."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._columns)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(newest_updates(batch_df))
        run_concurrently(
            self.spark,
            lambda: self.trials.merge(batch_id, incoming_df),
            lambda: self.totals.write(
                batch_id, self._totals_after(incoming_df, batch_id)
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.latest()

    def _totals_after(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            dfs = [self._changes({1: incoming_df})]
        else:
            before_df = checkpoint(self.trials.rows_before(batch_id, incoming_df))
            after_df = newest_updates(union_all([before_df, incoming_df]))
            dfs = [
                self.totals.read([batch_id - 1]),
                self._changes({-1: before_df, 1: after_df}),
            ]
        return (
            union_all(dfs)
            .groupBy(self.group)
            .agg(*sums(*self._summed))
            .where("n_trials > 0")
        )

    def _changes(self, dfs_by_sign: Mapping[int, DataFrame]) -> DataFrame:
        signed_df = union_all(
            df.withColumn("sign", lit(sign)) for sign, df in dfs_by_sign.items()
        )
        return self.contributions(signed_df.where(has_status())).selectExpr(
            self.group,
            "sign AS n_trials",
            *(f"sign * {name} AS {name}" for name in self.amounts),
        )


class StatusCounts(RunningTotals):
    """Trial counts and total enrollment by current status."""

    name = "status_counts"
    inputs = ("overall_status", "enrollment_count")
    group = "overall_status"
    amounts = ("total_enrollment",)

    def contributions(self, trials_df: DataFrame) -> DataFrame:
        return trials_df.withColumn("total_enrollment", zeroifnull("enrollment_count"))


class ConditionOutcomes(RunningTotals):
    """Trial and outcome counts by normalized condition, based on each trial's latest update."""

    name = "condition_outcomes"
    inputs = ("overall_status", "conditions")
    group = "condition_name"
    amounts = ("completed", "abandoned")

    def __init__(
        self, spark: SparkSession, output_dir: str, condition_map: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self._given_map = condition_map

    def contributions(self, trials_df: DataFrame) -> DataFrame:
        outcome_columns = [
            is_completed().cast("int").alias("completed"),
            is_abandoned().cast("int").alias("abandoned"),
        ]
        entries_df = condition_entries(trials_df, self._condition_map)
        return entries_df.select(
            "nct_id", "sign", self.group, *outcome_columns
        ).distinct()

    @cached_property
    def _condition_map(self) -> DataFrame:
        """The mapping saved on the first run, so retractions use the original condition names."""
        path = f"{self.folder}/condition_map"
        mapping_table = Versions(self.spark, path, TABLE_SCHEMAS["condition_map"])
        mapping_table.write(0, self._given_map)
        return mapping_table.latest()

"""Alerts for open trials that an update reports as abandoned."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from trialstar.functions.outcomes import is_abandoned, is_concluded
from trialstar.functions.trials import has_id
from trialstar.operators.checkpoints import Measured, measure
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import first_per_key
from trialstar.plans.updates.changes import UPDATE_ORDER
from trialstar.schemas import to_ddl
from trialstar.sources.versioned import MergedTable
from trialstar.streaming.job import StreamingJob

_ALERT_TYPES = {
    "nct_id": "string",
    "update_id": "bigint",
    "extracted_at": "timestamp_ntz",
    "overall_status": "string",
    "lead_sponsor_name": "string",
}


class AbandonmentAlerts(StreamingJob):
    """Maintains ``alerts``: the earliest abandonment update for each trial that is open in ``raw``.

    An alert is retained if the trial resumes, and is corrected if an earlier update arrives late.
    """

    name = "abandonment_alerts"

    def __init__(self, spark: SparkSession, output_dir: str, raw: DataFrame) -> None:
        super().__init__(spark, output_dir)
        self._raw = raw
        self.alerts = MergedTable(
            spark,
            f"{self.folder}/alerts",
            to_ddl(_ALERT_TYPES),
            ["nct_id"],
            _get_earliest_alerts,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_abandoned()).select(*_ALERT_TYPES)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.merge(
            batch_id,
            _get_earliest_alerts(lookup(batch, self._watched, "nct_id", "left_semi")),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    @cached_property
    def _watched(self) -> Measured:
        """IDs of trials with no concluded raw record, computed once and reused across batches."""
        by_trial = self._raw.where(has_id()).groupBy("nct_id")
        open_flags = by_trial.agg((count_if(is_concluded()) == 0).alias("is_open"))
        return measure(open_flags.where("is_open").select("nct_id"))


def _get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    return first_per_key(alerts, ["nct_id"], UPDATE_ORDER)

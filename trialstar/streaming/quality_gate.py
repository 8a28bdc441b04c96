"""Streaming data quality validation for trial updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from trialstar.operators.checkpoints import checkpoint
from trialstar.operators.reshape import union_all
from trialstar.plans.audits.rules import violated_rules
from trialstar.plans.star.staging import stage_trials
from trialstar.schemas import DELIVERY_TYPES, STAGED_TYPES, TABLE_SCHEMAS, to_ddl
from trialstar.session import run_concurrently
from trialstar.settings import DEFAULTS, Settings
from trialstar.sources.versioned import Versions
from trialstar.streaming.job import StreamingJob
from trialstar.streaming.seen_updates import SeenUpdateStore


class QualityGate(StreamingJob):
    """Appends deduplicated updates to ``staged`` if valid, or unchanged to ``quarantine`` if not."""

    name = "quality_gate"

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, output_dir)
        self.settings = settings
        quarantine_schema = f"{TABLE_SCHEMAS['trial_updates']}, broken_rules string"
        self.staged = Versions(
            spark, f"{self.folder}/staged", to_ddl(DELIVERY_TYPES | STAGED_TYPES)
        )
        self.quarantine = Versions(
            spark, f"{self.folder}/quarantine", quarantine_schema
        )
        self.seen = SeenUpdateStore(spark, f"{self.folder}/seen")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = self.seen.first_deliveries(batch_df, batch_id)
        checked_df = checkpoint(
            deduped_df.withColumn(
                "broken_rules", violated_rules(settings=self.settings)
            )
        )
        valid_df = checked_df.where("broken_rules = ''").drop("broken_rules")
        run_concurrently(
            self.spark,
            lambda: self.staged.write(batch_id, stage_trials(valid_df, self.settings)),
            lambda: self.quarantine.write(
                batch_id, checked_df.where("broken_rules != ''")
            ),
            lambda: self.seen.add(checked_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the validation result for every update processed so far."""
        checked_df = union_all(
            [self.staged.read(), stage_trials(self.quarantine.read(), self.settings)]
        )
        return checked_df.select(
            "update_id",
            "nct_id",
            "start_date",
            "completion_date",
            col("broken_rules").isNull().alias("accepted"),
            coalesce("broken_rules", lit("")).alias("broken_rules"),
        )

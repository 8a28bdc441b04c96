"""Daily volume, outcome and late-arrival metrics for the update feed, by extraction date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date, when

from trialstar.functions.aggregates import sums
from trialstar.functions.outcomes import is_abandoned, is_completed
from trialstar.operators.checkpoints import checkpoint
from trialstar.schemas import DELIVERY_TYPES
from trialstar.session import run_concurrently
from trialstar.sources.versioned import Versions
from trialstar.streaming.job import StreamingJob
from trialstar.streaming.seen_updates import SeenUpdateStore

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_COUNT_COLUMNS = ("n_updates", "completed", "abandoned", "n_late")
_SCHEMA = (
    "extract_day date, n_updates bigint, completed bigint, abandoned bigint, n_late bigint, "
    "last_landed_at timestamp_ntz"
)


class DailyOutcomes(StreamingJob):
    """Maintains daily aggregates in ``days``, counting late updates under their extraction date.

    Each micro-batch is deduplicated and its counts are added to the previous snapshot.
    """

    name = "daily_outcomes"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.days = Versions(spark, f"{self.folder}/days", _SCHEMA)
        self.seen = SeenUpdateStore(spark, f"{self.folder}/seen")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*DELIVERY_TYPES, "overall_status")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = checkpoint(self.seen.first_deliveries(batch_df, batch_id))
        is_late = expr(f"landed_at - extracted_at > {LATENESS_THRESHOLD}")
        predicates = (lit(True), is_completed(), is_abandoned(), is_late)
        increments_df = deduped_df.select(
            to_date("extracted_at").alias("extract_day"),
            *(
                when(pred, 1).otherwise(0).alias(name)
                for name, pred in zip(_COUNT_COLUMNS, predicates)
            ),
            col("landed_at").alias("last_landed_at"),
        )
        daily_df = (
            self.days.read([batch_id - 1] if batch_id else [])
            .unionByName(increments_df)
            .groupBy("extract_day")
            .agg(
                *sums(*_COUNT_COLUMNS), F.max("last_landed_at").alias("last_landed_at")
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.days.write(batch_id, daily_df),
            lambda: self.seen.add(deduped_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.days.latest()

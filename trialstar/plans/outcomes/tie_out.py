"""Reconciliation of metrics between the raw table and the star schema, to detect data loss."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from trialstar.functions.outcomes import COUNT_COLUMNS
from trialstar.operators.lookup import lookup
from trialstar.operators.reconcile import reconcile
from trialstar.operators.reshape import union_all
from trialstar.plans.outcomes.headline import overview_metrics
from trialstar.plans.outcomes.report import mart_outcome_counts, record_outcome_counts
from trialstar.plans.star.models import FACT, Models
from trialstar.plans.star.staging import stage_trials
from trialstar.settings import DEFAULTS, Settings
from trialstar.vocabulary import NONE_LABEL

_STATUS_COUNT = "status_count"


def reconcile_headline_metrics(
    raw: DataFrame, marts: Models, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare status counts and overview metrics over all raw records with the dashboard values.

    Like the dashboard, the report side joins the fact table to the status dimension and uses stored
    flags and durations. The inner join drops records without a status, which surfaces as a mismatch.
    """
    statuses = marts["dim_status"].select("status_id", "status_code")
    reported = lookup(marts[FACT], statuses, "status_id", "inner")
    stored_duration = when(col("is_completed"), col("duration_days"))
    return reconcile(
        _headline_metrics(
            stage_trials(raw, settings).agg(*overview_metrics()), raw, "overall_status"
        ),
        _headline_metrics(
            reported.agg(*overview_metrics(stored_duration)), reported, "status_code"
        ),
        keys=["metric", "item"],
        when_absent=when(col("metric") == _STATUS_COUNT, 0.0),
    )


def reconcile_factor_counts(
    raw: DataFrame, condition_map: DataFrame, models: Models
) -> DataFrame:
    """Compare raw and star schema outcome counts for every group of the six factors."""

    def unpivot_counts(factor_counts: Mapping[str, DataFrame]) -> DataFrame:
        groups = union_all(
            df.withColumn("factor_name", lit(name))
            for name, df in factor_counts.items()
        )
        labelled = groups.where(col("label").isNotNull())
        return labelled.unpivot(
            ["factor_name", "label"], COUNT_COLUMNS, "metric", "value"
        )

    return reconcile(
        unpivot_counts(record_outcome_counts(raw, condition_map)),
        unpivot_counts(mart_outcome_counts(models)),
        keys=["factor_name", "label", "metric"],
        when_absent=lit(0),
    )


def _headline_metrics(
    overview: DataFrame, records: DataFrame, status_col: str
) -> DataFrame:
    overall = overview.unpivot([], None, "metric", "value").withColumn(
        "item", lit("all")
    )
    status_counts = records.groupBy(
        coalesce(status_col, lit(NONE_LABEL)).alias("item")
    ).agg(lit(_STATUS_COUNT).alias("metric"), count("*").cast("double").alias("value"))
    return union_all([overall, status_counts])

"""Publish the outcome report and reconcile the exported star schema with its source."""

import logging

from pyspark.sql import DataFrame

from trialstar.plans.outcomes import headline, tie_out
from trialstar.plans.outcomes.report import factor_report
from trialstar.plans.star.models import FACT, Models
from trialstar.session import run_concurrently
from trialstar.settings import DEFAULTS, Settings
from trialstar.sources.tables import write_table

log = logging.getLogger(__name__)


def publish_report(
    models: Models, report_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write ``sections``, ``overview`` and ``status_distribution``, and return the sections."""
    fact = models[FACT]
    sections, *_ = run_concurrently(
        fact.sparkSession,
        lambda: write_table(factor_report(models, settings), report_dir, "sections"),
        lambda: write_table(headline.overview(fact), report_dir, "overview"),
        lambda: write_table(
            headline.status_distribution(fact), report_dir, "status_distribution"
        ),
    )
    return sections


def tie_out_export(
    raw: DataFrame,
    exported_models: Models,
    report_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return ``tie_out``, a reconciliation of the raw and exported headline metrics."""
    metrics = write_table(
        tie_out.reconcile_headline_metrics(raw, exported_models, settings),
        report_dir,
        "tie_out",
    )
    if n_mismatches := metrics.where("NOT is_match").count():
        log.warning("%d figures of the export differ from the source", n_mismatches)
    return metrics

"""Jobs that generate mapping proposals and forecasts, with evaluation metrics for each model."""

import logging

from pyspark.sql import DataFrame

from trialstar.plans.conditions import curation, matcher
from trialstar.plans.statistics import forecasts
from trialstar.settings import DEFAULTS, Settings
from trialstar.sources.mapping_csv import write_mapping_csv
from trialstar.sources.tables import write_table

log = logging.getLogger(__name__)


def suggest_mapping(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write ``proposed_mapping_csv``, ready to be added to the mapping, and return the evidence."""
    proposals = curation.suggest_mappings(raw)
    write_mapping_csv(proposals, output_dir, "proposed_mapping_csv")
    return proposals


def match_conditions(
    raw: DataFrame, condition_map: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``proposed_names``; write the held-out accuracy to ``matcher_quality``."""
    proposals = write_table(
        matcher.propose_names(raw, condition_map), output_dir, "proposed_names"
    )
    _report_metrics(
        matcher.held_out_accuracy(proposals, condition_map),
        output_dir,
        "matcher_quality",
    )
    return proposals


def score_risks(
    raw: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return ``abandonment_risks``; write the ROC AUC to ``risk_quality``."""
    risks = write_table(
        forecasts.abandonment_risk(raw, settings), output_dir, "abandonment_risks"
    )
    _report_metrics(forecasts.evaluate_risk_model(risks), output_dir, "risk_quality")
    return risks


def forecast_durations(
    raw: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return ``durations``; write model and median baseline errors to ``duration_quality``."""
    durations = write_table(
        forecasts.trial_duration(raw, settings), output_dir, "durations"
    )
    _report_metrics(
        forecasts.evaluate_duration_model(durations, raw, settings),
        output_dir,
        "duration_quality",
    )
    return durations


def _report_metrics(metrics: DataFrame, output_dir: str, name: str) -> None:
    log.info("%s: %s", name, write_table(metrics, output_dir, name).first().asDict())

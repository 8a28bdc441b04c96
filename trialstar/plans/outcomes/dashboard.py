"""Dashboard dataset built from the marts: fifteen measures per chart category across three pages.

Both dimensions and bridge tables filter the fact table. A member of a bridged dimension selects
each fact row of the trials that list it once, even if the member is listed repeatedly. All records
sharing a trial ID therefore count toward every value that any of them lists, as they would in a BI
tool over the same star schema. The outcome report instead counts each record only toward its own
values; the two approaches agree after ``dedupe``.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from trialstar.functions.aggregates import sums
from trialstar.functions.outcomes import percent
from trialstar.functions.text import lookup_label
from trialstar.functions.trials import enrollment_band, has_id, is_medical_condition
from trialstar.operators.checkpoints import checkpoint, measure
from trialstar.operators.lookup import lookup
from trialstar.operators.reshape import union_all
from trialstar.plans.star import bridges
from trialstar.plans.star.fact import DATE_ROLES
from trialstar.plans.star.models import FACT, Models
from trialstar.settings import DEFAULTS, Settings
from trialstar.vocabulary import ALL_LABEL, PHASE_LABELS, SPONSOR_CLASS_LABELS, UNKNOWN


@dataclass(frozen=True)
class Visual:
    """A chart's dashboard page and, for a multi-valued dimension, its bridge table."""

    page: str
    bridge: bridges.Bridge | None = None


VISUALS = {
    "headline": Visual("overview"),
    "year": Visual("overview"),
    "status": Visual("overview"),
    "phase": Visual("design", bridges.PHASE_BRIDGE),
    "intervention": Visual("design", bridges.INTERVENTION_BRIDGE),
    "sponsor": Visual("design"),
    "enrollment": Visual("population"),
    "condition": Visual("population", bridges.CONDITION_BRIDGE),
    "country": Visual("population", bridges.COUNTRY_BRIDGE),
}
_ON_FACT = [name for name, visual in VISUALS.items() if not visual.bridge]
_ON_BRIDGES = [name for name, visual in VISUALS.items() if visual.bridge]


def dashboard(
    models: Models,
    slicers: Mapping[str, Collection[str]] | None = None,
    date_role: str = "date_id_start",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the fifteen measures, with one row per ``page``, ``visual`` and ``label``.

    The condition and country charts show only the medical conditions and countries that meet their
    minimum support thresholds, both relative to the filtered row count. ``share_of_shown`` is a
    category's trial count as a percentage of its visual's displayed total, as in a donut chart.

    Args:
        slicers: The selected labels by visual, such as ``{"phase": ["Phase II"]}``. A trial must
            match at least one label in every slicer.
        date_role: The fact table's date key used to derive the year.
    """
    slicers = slicers or {}
    if unknown := set(slicers) - set(VISUALS):
        raise ValueError(f"no such visual: {', '.join(sorted(unknown))}")
    if date_role not in DATE_ROLES:
        raise ValueError(f"the date role must be one of {', '.join(DATE_ROLES)}")

    facts = _labelled_facts(models, date_role)
    for visual, labels in slicers.items():
        if visual in _ON_FACT:
            facts = facts.where(col(visual).isin(*labels))
        else:
            matches = _bridge_members(models, visual).where(col("label").isin(*labels))
            facts = lookup(
                facts, matches.select("nct_id").distinct(), "nct_id", "left_semi"
            )
    additive_cols = _additive_measures()
    filtered = measure(
        facts.withColumns(additive_cols).select("nct_id", *_ON_FACT, *additive_cols)
    )

    unpivoted = filtered.frame.unpivot(list(additive_cols), _ON_FACT, "visual", "label")
    per_trial = (
        filtered.frame.where(has_id()).groupBy("nct_id").agg(*sums(*additive_cols))
    )
    members = union_all(
        _bridge_members(models, visual) for visual in _ON_BRIDGES
    ).distinct()
    bridged = lookup(members, per_trial, "nct_id", skewed_like=filtered.frame).where(
        "n_trials > 0"
    )
    category_totals = checkpoint(
        union_all([unpivoted, bridged])
        .groupBy("visual", "label")
        .agg(*sums(*additive_cols))
        .where(_is_shown(filtered.n_rows, settings))
    )
    page = lookup_label(
        "visual", {name: visual.page for name, visual in VISUALS.items()}
    )
    visual_totals = category_totals.groupBy("visual").agg(
        F.sum("n_trials").alias("n_shown")
    )
    return lookup(category_totals, visual_totals, "visual").select(
        page.alias("page"),
        "visual",
        "label",
        *_measures(filtered.n_rows),
        percent("n_trials", "n_shown").alias("share_of_shown"),
    )


def _labelled_facts(models: Models, date_role: str) -> DataFrame:
    """Return fact rows that have a status, with a label column for each non-bridged visual."""
    statuses = models["dim_status"].select(
        "status_id", col("status_label").alias("status")
    )
    years = models["dim_date"].selectExpr(
        f"date_id AS {date_role}", "string(year) AS year"
    )
    facts = lookup(
        lookup(models[FACT], statuses, "status_id", "inner"), years, date_role
    )
    sponsor_class = col("lead_sponsor_class")
    return facts.withColumns(
        {
            "headline": lit(ALL_LABEL),
            "sponsor": when(
                sponsor_class != "", lookup_label(sponsor_class, SPONSOR_CLASS_LABELS)
            ),
            "enrollment": enrollment_band(),
        }
    )


def _bridge_members(models: Models, visual: str) -> DataFrame:
    """Return the trial IDs and category labels from a visual's bridge table."""
    bridge = VISUALS[visual].bridge
    label = (
        lookup_label(bridge.label, PHASE_LABELS)
        if visual == "phase"
        else col(bridge.label)
    )
    return models[bridge.name].select(
        "nct_id", lit(visual).alias("visual"), label.alias("label")
    )


def _additive_measures() -> dict[str, Column]:
    """Return row-level expressions that sum to the measures' numerators and denominators."""
    duration = when(col("is_completed"), col("duration_days"))
    count_flags = {
        "n_trials": lit(True),
        "n_completed": col("is_completed"),
        "n_abandoned": col("is_abandoned"),
        "n_unreported": col("overall_status") == UNKNOWN,
        "n_enrollments": col("enrollment_count").isNotNull(),
        "n_durations": duration.isNotNull(),
        "n_lags": col("reporting_lag_days").isNotNull(),
    }
    value_cols = {
        "enrolled": col("enrollment_count"),
        "duration": duration,
        "lag": col("reporting_lag_days"),
        "sites": col("locations_count"),
    }
    return {name: flag.cast("int") for name, flag in count_flags.items()} | value_cols


def _measures(n_selected: int) -> list[Column]:
    concluded = col("n_completed") + col("n_abandoned")
    measures = {
        "total_trials": col("n_trials"),
        "completed_trials": col("n_completed"),
        "abandoned_trials": col("n_abandoned"),
        "concluded_trials": concluded,
        "completion_rate": percent("n_completed", "n_trials"),
        "abandonment_rate": percent("n_abandoned", "n_trials"),
        "completion_rate_concluded": percent("n_completed", concluded),
        "abandonment_rate_concluded": percent("n_abandoned", concluded),
        "unreported_rate": percent("n_unreported", "n_trials"),
        "share_of_trials": percent("n_trials", lit(n_selected)),
        "total_enrollment": zeroifnull("enrolled"),
        "avg_enrollment": F.round(try_divide("enrolled", "n_enrollments")),
        "avg_duration_days": F.round(try_divide("duration", "n_durations")),
        "avg_reporting_lag_days": F.round(try_divide("lag", "n_lags")),
        "avg_sites": F.round(try_divide("sites", "n_trials"), 1),
    }
    return [expr.alias(name) for name, expr in measures.items()]


def _is_shown(n_selected: int, settings: Settings) -> Column:
    visual = col("visual")
    n_trials = col("n_trials")
    has_min_support = n_trials >= settings.group_support.threshold(n_selected)
    return (
        when(visual == "condition", has_min_support & is_medical_condition("label"))
        .when(
            visual == "country",
            n_trials >= settings.country_support.threshold(n_selected),
        )
        .otherwise(col("label").isNotNull())
    )

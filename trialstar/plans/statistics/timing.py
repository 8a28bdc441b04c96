"""Trial duration statistics, corrected for right censoring at the end of the observation window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    product,
    when,
    year,
)

from trialstar.functions.dates import (
    days_between,
    null_outside_range,
    parse_partial_date,
)
from trialstar.functions.outcomes import is_abandoned, is_completed, is_concluded
from trialstar.functions.trials import has_sponsor
from trialstar.operators.reshape import compute_once
from trialstar.settings import DEFAULTS, Settings
from trialstar.vocabulary import UNKNOWN

DAYS_PER_MONTH = 30


def compute_duration_bias(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the warehouse's mean duration with the mean based on actual dates, by start year.

    The warehouse drops completion dates after the window, so it misses long trials that started in
    later years. It also treats estimated dates as actual.
    """
    trials = _filter_started_in_window(raw.where(is_completed()), settings)
    is_actual = (col("start_date_type") == "ACTUAL") & (
        col("completion_date_type") == "ACTUAL"
    )
    mart_days = days_between("started", null_outside_range("ended", settings.window))
    actual_days = when(is_actual, days_between("started", "ended"))
    return trials.groupBy(year("started").alias("start_year")).agg(
        count(mart_days).alias("mart_rows"),
        avg(mart_days).alias("mart_avg_days"),
        count(actual_days).alias("actual_rows"),
        avg(actual_days).alias("actual_avg_days"),
        count_if(col("ended") > settings.window.last.isoformat()).alias("cut_off_rows"),
    )


def compute_incidence_curves(
    raw: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the cumulative incidence of completion and abandonment by month since trial start.

    Uses the Aalen-Johansen estimator per sponsor class, with the two outcomes as competing risks.
    Trials still open at the end of the window are right-censored on that date. Trials of unknown
    status, and concluded trials without a valid end date, are excluded.
    """
    window_end = lit(settings.window.last.isoformat()).cast("date")
    cohort = _filter_started_in_window(
        raw.where(has_sponsor() & (col("overall_status") != UNKNOWN)), settings
    ).where(~is_concluded() | (col("ended") >= col("started")))
    has_event = is_concluded() & (col("ended") <= window_end)
    followup_days = days_between(
        "started", when(has_event, col("ended")).otherwise(window_end)
    )
    monthly_counts = cohort.groupBy(
        "lead_sponsor_class", floor(followup_days / DAYS_PER_MONTH).alias("month_no")
    ).agg(
        count("*").alias("leaving"),
        count_if(has_event & is_completed()).alias("completed"),
        count_if(has_event & is_abandoned()).alias("abandoned"),
    )

    # Each partition has at most one row per month of the observation window.
    by_month = Window.partitionBy("lead_sponsor_class").orderBy("month_no")
    prior_months = by_month.rowsBetween(Window.unboundedPreceding, -1)
    remaining_months = by_month.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    events = col("completed") + col("abandoned")
    at_risk = col("at_risk")
    survival_prob = coalesce(product(1 - events / at_risk).over(prior_months), lit(1.0))
    incidences = [
        F.sum(col("still_open") * col(outcome) / at_risk)
        .over(by_month)
        .alias(f"cum_{outcome}")
        for outcome in ("completed", "abandoned")
    ]
    return (
        monthly_counts.withColumn("at_risk", F.sum("leaving").over(remaining_months))
        .where(events > 0)
        .withColumn("still_open", survival_prob)
        .select(
            "lead_sponsor_class",
            "month_no",
            "at_risk",
            "completed",
            "abandoned",
            *incidences,
        )
    )


def _filter_started_in_window(raw: DataFrame, settings: Settings) -> DataFrame:
    """Keep records whose parsed ``started`` date is in the window; ``ended`` is not restricted."""
    with_dates = compute_once(
        raw,
        started=parse_partial_date("start_date", settings.window),
        ended=parse_partial_date("completion_date"),
    )
    return with_dates.where(col("started").isNotNull())

"""The fact table: exactly one row for each staged record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from trialstar.functions.dates import days_between, null_outside_range
from trialstar.functions.outcomes import outcome_flags
from trialstar.functions.trials import SPONSOR_KEY, sponsor_name
from trialstar.operators.checkpoints import Measured
from trialstar.operators.lookup import lookup, lookup_wide
from trialstar.settings import DEFAULTS, Settings

# Foreign keys to the role-playing date dimension, mapped to their source date columns.
DATE_ROLES = {
    "date_id_start": "start_date",
    "date_id_primary_completion": "primary_completion_date",
    "date_id_completion": "completion_date",
    "date_id_first_posted": "study_first_posted_date",
}

# Fact table columns, in schema order.
FACT_COLUMNS = (
    "nct_id",
    "brief_title",
    "official_title",
    "overall_status",
    "status_id",
    "is_completed",
    "is_abandoned",
    "is_concluded",
    "start_date",
    "date_id_start",
    "primary_completion_date",
    "date_id_primary_completion",
    "completion_date",
    "date_id_completion",
    "study_first_posted_date",
    "date_id_first_posted",
    "study_type",
    "enrollment_count",
    "enrollment_type",
    "lead_sponsor_class",
    "sponsor_id",
    "lead_sponsor_name",
    "is_fda_regulated_drug",
    "is_fda_regulated_device",
    "locations_count",
    "duration_days",
    "reporting_lag_days",
    "brief_summary",
    "disposition_events",
)


def duration_days() -> Column:
    """Return the number of days between a staged record's start and completion dates."""
    return days_between("start_date", "completion_date")


def trial_fact(
    staged: DataFrame,
    statuses: Measured,
    sponsors: Measured,
    settings: Settings = DEFAULTS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table with dimension keys, outcome flags, durations and any ``extra_cols``.

    A record without a status or a sponsor class is retained with a null key, which the data tests
    report. The date dimension is contiguous and keyed by the date itself, so each of the four date
    keys uses a range check instead of a join.
    """
    status_ids = statuses.select(
        col("status_code").alias("overall_status"), "status_id"
    )
    sponsor_ids = sponsors.select(*SPONSOR_KEY, "sponsor_id")
    joined = lookup_wide(staged.select("*", sponsor_name()), sponsor_ids, SPONSOR_KEY)
    joined = lookup(joined, status_ids, "overall_status")
    derived_cols = {
        **outcome_flags(),
        **{
            key: null_outside_range(date_col, settings.calendar)
            for key, date_col in DATE_ROLES.items()
        },
        "duration_days": duration_days(),
        "reporting_lag_days": days_between(
            "primary_completion_date", "completion_date"
        ),
    }
    return joined.withColumns(derived_cols).select(*FACT_COLUMNS, *extra_cols)

"""Site, primary purpose and disposition details that raw records omit or leave unparsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    posexplode,
    transform,
)

from trialstar.functions.dates import days_between, parse_partial_date
from trialstar.functions.outcomes import is_abandoned, outcome_rates
from trialstar.functions.text import null_if_empty, default_if_empty, trim_spaces
from trialstar.functions.trials import has_id
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import first_per_key
from trialstar.operators.reshape import compute_once, union_all, with_json
from trialstar.plans.outcomes.tallies import tally
from trialstar.sources.pages import (
    VERSION_COLUMNS,
    explode_studies,
    newest_versions,
    parse_pages,
)
from trialstar.vocabulary import NONE_LABEL

_EVENTS = (
    "array<struct<"
    "disposition_type_code string, disposition_description string, disposition_date string>>"
)


def site_counts(pages: DataFrame) -> DataFrame:
    """Count sites and trials per country, using the latest version of each trial."""
    studies = _extract_study_values(
        pages, "contactsLocationsModule", "locations.country"
    )
    site_countries = F.filter(
        transform("value", trim_spaces), lambda country: country != ""
    )
    trials = compute_once(newest_versions(studies), sites=site_countries)
    return (
        trials.withColumn("is_multinational", array_min("sites") != array_max("sites"))
        .select("nct_id", "is_multinational", explode("sites").alias("country_name"))
        .groupBy("nct_id", "is_multinational", "country_name")
        .count()
        .groupBy("country_name")
        .agg(
            F.sum("count").alias("n_sites"),
            count("*").alias("n_trials"),
            count_if("is_multinational").alias("n_multinational"),
            F.max("count").alias("max_sites"),
        )
    )


def fill_primary_purpose(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Backfill missing primary purposes with each trial's latest non-empty value in the API pages.

    The registry moved the field into ``designInfo``, where the flattening step does not read it.
    """
    purposes = _extract_study_values(
        pages, "designModule", "designInfo.primaryPurpose"
    ).where("value != ''")
    latest = newest_versions(purposes).select(
        "nct_id", col("value").alias("found_purpose")
    )
    purpose = coalesce(null_if_empty("primary_purpose"), "found_purpose")
    return (
        lookup(raw, latest, "nct_id")
        .withColumn("primary_purpose", purpose)
        .select(*raw.columns)
    )


def purpose_outcomes(raw: DataFrame) -> DataFrame:
    """Compute outcome rates by primary purpose, grouping missing values under ``(none)``."""
    counts = tally(raw, default_if_empty("primary_purpose", NONE_LABEL))
    return counts.withColumns(outcome_rates()).withColumnRenamed(
        "label", "primary_purpose"
    )


def disposition_events(raw: DataFrame) -> DataFrame:
    """Explode each record's disposition events into rows, with days since the trial's start."""
    with_events = raw.where(col("disposition_events") != "[]")
    events = with_json(with_events, "events", "disposition_events", _EVENTS).select(
        "nct_id",
        "overall_status",
        "start_date",
        posexplode("events").alias("place", "event"),
    )
    event_date = parse_partial_date("event.disposition_date")
    return events.select(
        "nct_id",
        "overall_status",
        (col("place") + 1).alias("event_no"),
        null_if_empty("event.disposition_type_code").alias("type_code"),
        null_if_empty("event.disposition_description").alias("description"),
        event_date.alias("event_date"),
        days_between(parse_partial_date("start_date"), event_date).alias(
            "days_from_start"
        ),
    )


def abandonment_reasons(raw: DataFrame) -> DataFrame:
    """Summarize abandonment reasons and timing, using each trial's latest event.

    Every abandoned trial with an ID is counted once. It is grouped under ``(none)`` if it has no
    events or its latest event has no description.
    """
    abandoned = raw.where(has_id() & is_abandoned())
    events = union_all([disposition_events(abandoned), abandoned.select("nct_id")])
    latest_first = map(
        desc, ("event_date", "event_no", "description", "days_from_start")
    )
    return (
        first_per_key(events, ["nct_id"], list(latest_first))
        .groupBy(default_if_empty("description", NONE_LABEL).alias("reason"))
        .agg(
            count("*").alias("n_trials"),
            F.round(avg("days_from_start")).alias("avg_days_from_start"),
        )
    )


def _extract_study_values(pages: DataFrame, module: str, path: str) -> DataFrame:
    """Extract the ID and the ``value`` at ``path`` in ``module`` for every study version."""
    return explode_studies(parse_pages(pages, ["identificationModule", module])).select(
        null_if_empty("study.identificationModule.nctId").alias("nct_id"),
        col(f"study.{module}.{path}").alias("value"),
        *VERSION_COLUMNS,
    )

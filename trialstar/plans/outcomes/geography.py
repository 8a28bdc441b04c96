"""Outcome analyses by country that supplement the report's top countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trialstar.functions.lists import COUNTRIES
from trialstar.functions.outcomes import outcome_rates, percent
from trialstar.operators.checkpoints import measure
from trialstar.operators.ordering import SortedGroups, group_sum
from trialstar.plans.outcomes.tallies import count_list_outcomes
from trialstar.settings import DEFAULTS, Settings


def major_countries(trials: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute outcome rates and trial shares for countries that meet the support threshold.

    The two shares use different denominators: ``share_of_shown`` sums to 100 across the returned
    countries, while ``share_of_all`` is the percentage of all trials that run in each country.
    """
    n_records, n_eligible = trials.selectExpr(
        "count(*)", "count(nct_id, overall_status)"
    ).first()
    is_major = col("total") >= settings.country_support.threshold(n_records)
    counts = measure(
        count_list_outcomes(trials, COUNTRIES).where(is_major), shown=F.sum("total")
    )
    shares = {
        "share_of_shown": percent("total", lit(counts.figures["shown"])),
        "share_of_all": percent("total", lit(n_eligible)),
    }
    with_rates = counts.frame.withColumns(outcome_rates() | shares)
    return with_rates.withColumnRenamed("label", "country_name")


def status_mix(trials: DataFrame) -> DataFrame:
    """Compute the status distribution per country to distinguish unreported from failed trials."""
    status_counts = count_list_outcomes(trials, COUNTRIES, "overall_status").select(
        col("label").alias("country_name"),
        "overall_status",
        col("total").alias("n_trials"),
    )
    by_country = SortedGroups.of(status_counts, ["country_name"], ["overall_status"])
    with_totals = by_country.with_columns(
        country_total=group_sum(col("n_trials"))
    ).rows()
    return with_totals.withColumn("share_pct", percent("n_trials", "country_total"))

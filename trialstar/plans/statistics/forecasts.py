"""Portfolio planning models that are trained on older trials and score newer ones.

Both are ridge regressions on features available at registration. The train/test split is by
registration date, so evaluation metrics are computed on held-out trials.
"""

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    log2,
    try_divide,
    when,
    zeroifnull,
)

from trialstar.functions import lists
from trialstar.functions.dates import days_between, parse_partial_date
from trialstar.functions.outcomes import (
    count_outcomes,
    is_abandoned,
    is_completed,
    is_concluded,
)
from trialstar.functions.trials import enrollment_band
from trialstar.operators.checkpoints import checkpoint, measure
from trialstar.operators.ordering import SortedGroups, group_sum, running_sum
from trialstar.plans.statistics.terms import get_frequent_terms, build_terms
from trialstar.settings import DEFAULTS, Settings

# By default, a term must occur in at least 1/N of the training records to become a feature.
FEATURE_SUPPORT_DIVISOR = 500

# Ridge (L2) penalties on the summed loss. Their effect decreases as the training set grows.
RISK_PENALTY = 20.0
DURATION_PENALTY = 10.0

# Fallback predictions for an empty training set.
DEFAULT_RISK = 0.5
DEFAULT_LOG_DAYS = 6.0


def abandonment_risk(
    raw: DataFrame, settings: Settings = DEFAULTS, one_in: int = FEATURE_SUPPORT_DIVISOR
) -> DataFrame:
    """Predict the probability that each held-out trial is abandoned, given that it concludes.

    Enrollment, completion dates and events are excluded to prevent target leakage, since they are
    updated when a trial stops.

    Args:
        one_in: Terms in at least ``1 / one_in`` of the training records become features. Rarer
            terms, such as most sponsors, have too few records to estimate a coefficient.
    """
    historical, holdout = _split_by_cutoff(
        raw.withColumn("terms", _design_terms()), settings
    )
    training = historical.where(is_concluded()).withColumn(
        "label", is_abandoned().cast("double")
    )
    scored = _fit_and_predict(
        LogisticRegression(standardization=False, tol=1e-4),
        RISK_PENALTY,
        training,
        holdout.select("nct_id", "overall_status", "terms"),
        estimate=vector_to_array(col("probability"))[1],
        default=DEFAULT_RISK,
        one_in=one_in,
    )
    return scored.withColumnRenamed("estimate", "risk")


def evaluate_risk_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC: the probability an abandoned trial outranks a completed one."""
    histogram = predictions.groupBy("risk").agg(*count_outcomes()).drop("total")
    # Tied pairs contribute 0.5.
    completed_below = col("through") - col("completed") / 2
    n_pairs = F.sum("abandoned").cast("double") * F.sum("completed")
    return (
        _with_cumulative_sum(histogram, "risk", "completed")
        .withColumn("below", completed_below)
        .agg(
            zeroifnull(F.sum(col("abandoned") + col("completed"))).alias("n_concluded"),
            try_divide(F.sum(col("abandoned") * col("below")), n_pairs).alias(
                "area_under_roc"
            ),
        )
    )


def trial_duration(
    raw: DataFrame, settings: Settings = DEFAULTS, one_in: int = FEATURE_SUPPORT_DIVISOR
) -> DataFrame:
    """Predict each held-out trial's duration if it completes, with ``actual_days`` where known.

    Durations vary multiplicatively, so the target is log-transformed. ``one_in`` controls feature
    selection as in :func:`abandonment_risk`.
    """
    actual = col("actual_days")
    derived_cols = {
        "terms": _design_terms(size=enrollment_band()),
        "actual_days": _actual_days(),
    }
    historical, holdout = _split_by_cutoff(raw.withColumns(derived_cols), settings)
    scored = _fit_and_predict(
        LinearRegression(standardization=False, solver="auto"),
        DURATION_PENALTY,
        historical.where(actual.isNotNull()).withColumn("label", log(actual)),
        holdout.select("nct_id", actual, "terms"),
        estimate=col("prediction"),
        default=DEFAULT_LOG_DAYS,
        one_in=one_in,
    )
    return scored.select("nct_id", actual, exp("estimate").alias("predicted_days"))


def evaluate_duration_model(
    predictions: DataFrame, raw: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of a training-median baseline."""
    historical, _ = _split_by_cutoff(raw, settings)
    median = _median(historical.select(_actual_days().alias("value")).dropna())
    actual = col("actual_days")
    eval_set = predictions.where(actual.isNotNull()).withColumn("median_days", median)
    return eval_set.agg(
        count("*").alias("n_completed"),
        avg(F.abs(log(col("predicted_days") / actual))).alias("model_error"),
        avg(F.abs(log(col("median_days") / actual))).alias("median_error"),
    )


def _with_cumulative_sum(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add the inclusive running sum of ``value_col`` by ``order_col`` as ``through``, and its ``total``."""
    ordered = SortedGroups.of(df.withColumn("all", lit(0)), ["all"], [order_col])
    sums = {"through": running_sum(col(value_col)), "total": group_sum(col(value_col))}
    return ordered.with_columns(**sums).rows()


def _median(df: DataFrame) -> Column:
    """Return the exact median of ``value``, averaging the two middle values for an even count."""
    cumulative = _with_cumulative_sum(df.groupBy("value").count(), "value", "count")
    median_bins = cumulative.where("total / 2 BETWEEN through - count AND through")
    return median_bins.agg(avg("value")).scalar()


def _actual_days() -> Column:
    days = days_between(
        parse_partial_date("start_date"), parse_partial_date("completion_date")
    )
    return when(is_completed() & (days > 0), days)


def _design_terms(**extra_features: Column) -> Column:
    """Build feature terms from a trial's sponsor, design, conditions, keywords and site count."""
    return build_terms(
        single={
            "class": col("lead_sponsor_class"),
            "sponsor": col("lead_sponsor_name"),
            "type": col("study_type"),
            "drug": col("is_fda_regulated_drug"),
            "device": col("is_fda_regulated_device"),
            "sites": floor(log2("locations_count")),
            **extra_features,
        },
        several={
            list_col.name: list_col.values()
            for list_col in (
                lists.PHASES,
                lists.INTERVENTION_TYPES,
                lists.CONDITIONS,
                lists.KEYWORDS,
            )
        },
    )


def _split_by_cutoff(
    records: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Split records into those posted before the cutoff and on or after it. Null dates are dropped."""
    is_before_cutoff = (
        col("study_first_posted_date") < settings.model_cutoff.isoformat()
    )
    return records.where(is_before_cutoff), records.where(~is_before_cutoff)


def _fit_and_predict(
    estimator: Predictor,
    penalty: float,
    training: DataFrame,
    holdout: DataFrame,
    estimate: Column,
    default: float,
    one_in: int,
) -> DataFrame:
    """Fit ``label`` on ``terms``, then score ``holdout``, replacing its ``terms`` with ``estimate``."""
    examples = measure(
        training.select("terms", "label"),
        mean=coalesce(avg("label"), lit(default)),
        varies=F.min("label") < F.max("label"),
    )
    output_cols = [column for column in holdout.columns if column != "terms"]
    vocabulary = list(get_frequent_terms(examples, one_in))
    if not (vocabulary and examples.figures["varies"]):
        return holdout.select(
            *output_cols, lit(examples.figures["mean"]).alias("estimate")
        )

    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    encoded = checkpoint(encoder.transform(examples.frame).drop("terms"))
    model = estimator.fit(encoded, {estimator.regParam: penalty / examples.n_rows})
    return model.transform(encoder.transform(holdout)).select(
        *output_cols, estimate.alias("estimate")
    )

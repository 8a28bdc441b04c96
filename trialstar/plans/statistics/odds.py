"""Adjusted odds ratios: each factor's effect on abandonment, controlling for the other five."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_repeat,
    array_union,
    col,
    count,
    count_if,
    lit,
    size,
    sort_array,
    transform,
)

from trialstar.functions.lists import COUNTRIES, INTERVENTION_TYPES, PHASES
from trialstar.functions.outcomes import is_abandoned, is_concluded
from trialstar.functions.text import null_if_empty
from trialstar.functions.trials import enrollment_band
from trialstar.operators.checkpoints import Measured, measure
from trialstar.operators.regression import fit_logistic
from trialstar.plans.conditions.mapping import with_condition_names
from trialstar.plans.statistics.terms import get_frequent_terms, build_terms

_RESULT_SCHEMA = pa.schema(
    [("term", pa.string()), ("n_rows", pa.int64()), ("odds_ratio", pa.float64())]
)


def odds_ratios(
    raw: DataFrame, condition_map: DataFrame, support_divisor: int = 100
) -> DataFrame:
    """Compute odds ratios from a ridge logistic regression of abandonment among concluded trials.

    Each factor value in at least ``1 / support_divisor`` of these trials becomes a binary feature.
    The result is empty unless both outcomes occur.
    """
    records = _labelled_terms(raw, condition_map)
    features = get_frequent_terms(records, support_divisor)
    weights = fit_logistic(
        _aggregate_training_rows(records.frame, list(features)), len(features)
    )
    if weights is None:
        return raw.sparkSession.createDataFrame(_RESULT_SCHEMA.empty_table())
    columns = [
        ["intercept", *features],
        [records.n_rows, *features.values()],
        np.exp(weights),
    ]
    return raw.sparkSession.createDataFrame(pa.table(columns, schema=_RESULT_SCHEMA))


def _labelled_terms(raw: DataFrame, condition_map: DataFrame) -> Measured:
    """Return one row per concluded record, with its ``is_abandoned`` label and distinct ``terms``."""
    terms = build_terms(
        single={
            "sponsor": null_if_empty("lead_sponsor_class"),
            "band": enrollment_band(),
        },
        several={
            "phase": PHASES.entries(),
            "intervention": INTERVENTION_TYPES.entries(),
            "country": COUNTRIES.entries(),
        },
    )
    records = raw.where(is_concluded()).select(
        is_abandoned().alias("is_abandoned"), terms.alias("terms"), "conditions"
    )
    condition_terms = build_terms(single={}, several={"condition": col("conditions")})
    return measure(
        with_condition_names(records, condition_map).select(
            "is_abandoned", array_union("terms", condition_terms).alias("terms")
        )
    )


def _aggregate_training_rows(records: DataFrame, features: list[str]) -> DataFrame:
    """Aggregate records with identical features into one weighted training row."""
    vocabulary = lit(features).cast("array<string>")
    indices = transform(
        "terms", lambda term: array_position(vocabulary, term).cast("int")
    )
    return (
        records.groupBy(sort_array(array_remove(indices, 0)).alias("indices"))
        .agg(count("*").alias("n"), count_if("is_abandoned").alias("positives"))
        .withColumn("values", array_repeat(lit(1.0), size("indices")))
    )

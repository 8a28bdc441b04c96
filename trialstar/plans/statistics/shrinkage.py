"""Sponsor abandonment rates with empirical Bayes shrinkage toward the sponsor class rate."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from trialstar.functions.numeric import log_gamma
from trialstar.functions.outcomes import is_abandoned, is_concluded
from trialstar.functions.trials import has_sponsor, sponsor_name
from trialstar.operators.checkpoints import checkpoint
from trialstar.operators.lookup import lookup

PRIOR_STRENGTHS = tuple(2**power for power in range(11))


def shrunken_rates(trials: DataFrame) -> DataFrame:
    """Smooth each sponsor's rate with ``prior_strength`` pseudo-observations at its class rate.

    This keeps one abandoned trial out of one from being reported as 100%. The prior strength is
    fitted by maximum likelihood over all sponsors, so it is small if their true rates differ.
    """
    sponsor_counts = checkpoint(
        trials.where(is_concluded() & has_sponsor())
        .groupBy("lead_sponsor_class", sponsor_name())
        .agg(count("*").alias("concluded"), count_if(is_abandoned()).alias("abandoned"))
    )
    class_rates = sponsor_counts.groupBy("lead_sponsor_class").agg(
        (F.sum("abandoned") / F.sum("concluded")).alias("class_rate")
    )
    sponsor_stats = lookup(sponsor_counts, class_rates, "lead_sponsor_class")
    strength = lit(_fit_prior_strength(sponsor_stats)).cast("bigint")
    posterior_mean = (col("abandoned") + strength * col("class_rate")) / (
        col("concluded") + strength
    )
    return sponsor_stats.withColumns(
        {"prior_strength": strength, "shrunken_rate": posterior_mean}
    )


def _fit_prior_strength(sponsor_stats: DataFrame) -> int:
    """Return the strength that maximizes the beta-binomial likelihood, the smallest if tied."""
    # A single trial is equally likely under every strength, and would only add numerical noise.
    informative = sponsor_stats.where(
        "class_rate > 0 AND class_rate < 1 AND concluded > 1"
    )
    # Up to a constant, the likelihood is a ratio of three rising factorials.
    gamma_terms = (
        informative.groupBy("class_rate", "concluded", "abandoned")
        .count()
        .withColumn("k", explode(lit(list(PRIOR_STRENGTHS))))
        .selectExpr(
            "k",
            """stack(3,
                count, k * class_rate, abandoned,
                count, k * (1 - class_rate), concluded - abandoned,
                -count, double(k), concluded) AS (power, base, steps)""",
        )
        .selectExpr("k", "stack(2, power, base + steps, -power, base) AS (power, x)")
    )
    log_likelihood = F.sum(col("power") * log_gamma(col("x")))
    scores = dict(gamma_terms.groupBy("k").agg(log_likelihood).collect())
    best_score = max(scores.values(), default=0.0)
    tied = (
        k
        for k, score in scores.items()
        if math.isclose(score, best_score, rel_tol=1e-12)
    )
    return min(tied, default=PRIOR_STRENGTHS[0])

"""Column expressions for trial completion and abandonment flags, counts and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from trialstar.vocabulary import ABANDONED, COMPLETED

COUNT_COLUMNS = ("total", "completed", "abandoned")


def has_status() -> Column:
    """Check whether a record has a status. Records without one are excluded from all rates."""
    return col("overall_status").isNotNull()


def is_completed(status_col: str = "overall_status") -> Column:
    """Check whether the trial completed as planned; null if the status is null."""
    return col(status_col) == COMPLETED


def is_abandoned(status_col: str = "overall_status") -> Column:
    """Check whether the trial stopped before its planned end; null if the status is null."""
    return col(status_col).isin(*ABANDONED)


def is_concluded(status_col: str = "overall_status") -> Column:
    """Check whether the trial was completed or abandoned; null if the status is null."""
    return col(status_col).isin(COMPLETED, *ABANDONED)


def outcome_flags(status_col: str = "overall_status") -> dict[str, Column]:
    """Return the three outcome flags, keyed by column name."""
    return {
        "is_completed": is_completed(status_col),
        "is_abandoned": is_abandoned(status_col),
        "is_concluded": is_concluded(status_col),
    }


def count_outcomes() -> list[Column]:
    """Return aggregate expressions for the ``total``, ``completed`` and ``abandoned`` counts."""
    return [
        count("*").alias("total"),
        count_if(is_completed()).alias("completed"),
        count_if(is_abandoned()).alias("abandoned"),
    ]


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int = 1
) -> Column:
    """Return the ratio as a percentage, rounded half up; null if ``denominator`` is 0."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return F.round(try_divide(numerator * 100.0, denominator), decimals)


def outcome_rates(total_col: str = "total") -> dict[str, Column]:
    """Return completion and abandonment rates as percentages of all trials in a group."""
    return {
        "c_pct": percent("completed", total_col),
        "a_pct": percent("abandoned", total_col),
    }


def concluded_rates() -> dict[str, Column]:
    """Return outcome rates over concluded trials only, so ongoing trials do not lower them."""
    concluded = col("completed") + col("abandoned")
    return {
        "c_concluded_pct": percent("completed", concluded),
        "a_concluded_pct": percent("abandoned", concluded),
    }

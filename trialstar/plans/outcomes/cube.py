"""Outcome counts for every combination of the dashboard's year, sponsor, size and phase filters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    grouping_id,
    lit,
    size,
    when,
    year,
)

from trialstar.functions.aggregates import sums
from trialstar.functions.lists import PHASES
from trialstar.functions.outcomes import COUNT_COLUMNS, count_outcomes, has_status
from trialstar.functions.text import default_if_empty
from trialstar.functions.trials import enrollment_band
from trialstar.vocabulary import ALL_LABEL, NONE_LABEL

_SINGLE_VALUED = ("start_year", "sponsor_class", "band")


def filter_cube(staged: DataFrame) -> DataFrame:
    """Build a cube over the four filters, with one row per non-empty cell of its 16 grouping sets.

    ``rolled_up`` is a bitmask of the filters set to ``(all)``: year 8, sponsor class 4, band 2
    and phase 1. Summing over phases would double-count multi-phase trials, so an "all phases"
    sentinel is appended to each phase list and only the other three dimensions are rolled up.
    """
    # Pre-aggregate so the cube's 16x expansion applies to distinct combinations, not records.
    base_counts = (
        staged.where(has_status())
        .groupBy(
            year("start_date").alias("start_year"),
            col("lead_sponsor_class").alias("sponsor_class"),
            enrollment_band().alias("band"),
            PHASES.name,
        )
        .agg(*count_outcomes())
    )
    phases = PHASES.values()
    phase_codes = when(size(phases) > 0, phases).otherwise(lit([NONE_LABEL]))
    cells = (
        base_counts.withColumns(
            {
                name: default_if_empty(col(name).cast("string"), NONE_LABEL)
                for name in _SINGLE_VALUED
            }
        )
        .withColumn(
            "phase_code", explode(array_append(phase_codes, lit(None).cast("string")))
        )
        .cube(*_SINGLE_VALUED, "phase_code")
        .agg(grouping_id().alias("subset"), *sums(*COUNT_COLUMNS))
        .where(col("subset").bitwiseAND(1) == 0)
    )
    rollup_mask = col("subset") + col("phase_code").isNull().cast("int")
    return cells.select(
        rollup_mask.cast("int").alias("rolled_up"),
        *_SINGLE_VALUED,
        "phase_code",
        *COUNT_COLUMNS
    ).fillna(ALL_LABEL)

"""Helpers for registry dates with day (``YYYY-MM-DD``) or month (``YYYY-MM``) precision."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, when

from trialstar.settings import DateRange

DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_OR_MONTH_PATTERN = r"\A[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?\z"


def parse_partial_date_sql(column: str, date_range: DateRange | None = None) -> str:
    """Return :func:`parse_partial_date` as a SQL string for use in view definitions."""
    # Validate the format first: Spark's cast also accepts bare years, padding and timestamps.
    predicate = f"{column} RLIKE r'{DAY_OR_MONTH_PATTERN}'"
    if date_range:
        # ISO date strings sort chronologically, so the range check needs no extra cast.
        predicate += f" AND rpad({column}, 10, '-01') BETWEEN '{date_range.first}' AND '{date_range.last}'"
    return f"CASE WHEN {predicate} THEN try_cast({column} AS DATE) END"


def parse_partial_date(column: str, date_range: DateRange | None = None) -> Column:
    """Parse a string column as a date, defaulting a missing day to the first of the month.

    Return null instead of raising for other formats, invalid dates or dates outside ``date_range``.
    """
    return expr(parse_partial_date_sql(column, date_range))


def null_outside_range(date_col: Column | str, date_range: DateRange) -> Column:
    """Return ``date_col`` if it falls within ``date_range``, otherwise null."""
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    return when(
        date_col.between(date_range.first.isoformat(), date_range.last.isoformat()),
        date_col,
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in days: negative if ``end`` is earlier, null if either is null."""
    return datediff(end, start).cast("bigint")

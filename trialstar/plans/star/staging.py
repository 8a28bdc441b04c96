"""Staging layer: parses the date strings in raw records into validated dates. No rows are dropped."""

from pyspark.sql import DataFrame

from trialstar.functions.dates import parse_partial_date, parse_partial_date_sql
from trialstar.schemas import DATE_TEXT_COLUMNS, RAW_COLUMNS
from trialstar.settings import DEFAULTS, Settings


def stage_trials(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the three trial dates. Malformed dates and those outside ``settings.window`` become null."""
    date_exprs = {
        name: parse_partial_date(name, settings.window) for name in DATE_TEXT_COLUMNS
    }
    return raw.withColumns(date_exprs)


def staging_view_sql(raw_table: str, settings: Settings = DEFAULTS) -> str:
    """Return the SQL for a view over ``raw_table`` that is equivalent to :func:`stage_trials`."""
    date_exprs = {
        name: parse_partial_date_sql(name, settings.window)
        for name in DATE_TEXT_COLUMNS
    }
    columns = (f"{date_exprs.get(name, name)} AS {name}" for name in RAW_COLUMNS)
    return f"SELECT {', '.join(columns)} FROM {raw_table}"

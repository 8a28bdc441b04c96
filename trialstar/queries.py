"""Registry of named queries and their SQL. Each query takes a session and a source directory."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from trialstar.jobs import queries as jobs
from trialstar.plans.audits import queries as audits
from trialstar.plans.conditions import queries as conditions
from trialstar.plans.extraction import queries as extraction
from trialstar.plans.outcomes import queries as outcomes
from trialstar.plans.star import queries as star
from trialstar.plans.statistics import queries as statistics
from trialstar.plans.updates import queries as updates
from trialstar.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    star,
    outcomes,
    audits,
    extraction,
    conditions,
    updates,
    statistics,
    streaming,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def discover_sql_files() -> dict[str, Traversable]:
    """Return the DuckDB SQL files packaged with the ``queries`` modules, keyed by name."""
    return {
        file.name.removesuffix(".sql"): file
        for module in _MODULES
        for file in (files(module.__package__) / "sql").iterdir()
    }


def render_duckdb_sql(name: str) -> str:
    """Render the DuckDB SQL over the source tables that is equivalent to the query ``name``.

    Each ``{{other}}`` placeholder is replaced with the statement ``other`` as a subquery.
    """
    template = discover_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_duckdb_sql(match[1])})", template
    )

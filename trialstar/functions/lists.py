"""Parsing for multi-valued raw columns, stored as ``|``-delimited strings or JSON arrays."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

from trialstar.functions.json_text import parse_string_array_strict
from trialstar.functions.text import trim_spaces

_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_ARRAY_PATTERN = (
    rf"\A\[(?:{_SIMPLE_STRING_PATTERN}(?:, ?{_SIMPLE_STRING_PATTERN})*+)?\]\z"
)


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array into an array of strings; null if the input is not a valid array."""
    # Fast path: nearly all arrays hold strings without escapes, which a regex parses 3x faster.
    simple_elements = regexp_extract_all(text, lit('"([^"]*+)"'), 1)
    return when(text.rlike(_SIMPLE_ARRAY_PATTERN), simple_elements).otherwise(
        parse_string_array_strict(text)
    )


@dataclass(frozen=True)
class ListColumn:
    """A multi-valued raw column.

    Attributes:
        name: The column name.
        is_json: Whether the column is a JSON array rather than a ``|``-delimited string.
        keeps_spaces: Whether a space-only element is kept as the dimension member ``''``.
    """

    name: str
    is_json: bool
    keeps_spaces: bool

    def elements(self) -> Column:
        """Return the raw elements; null if the column is null, an empty string or malformed."""
        text = col(self.name)
        return when(
            text != "", parse_string_array(text) if self.is_json else split(text, r"\|")
        )

    def entries(self) -> Column:
        """Return the trimmed elements used in the dimension, including duplicates; never null."""
        non_empty = F.filter(
            coalesce(self.elements(), array()), lambda element: element != ""
        )
        trimmed = transform(non_empty, trim_spaces)
        return trimmed if self.keeps_spaces else array_remove(trimmed, "")

    def values(self) -> Column:
        """Return the distinct, trimmed, non-blank elements; never null."""
        trimmed = transform(coalesce(self.elements(), array()), trim_spaces)
        return array_except(trimmed, lit(["", None]))


PHASES = ListColumn("phases", is_json=False, keeps_spaces=True)
CONDITIONS = ListColumn("conditions", is_json=False, keeps_spaces=False)
KEYWORDS = ListColumn("keywords", is_json=False, keeps_spaces=False)
COUNTRIES = ListColumn("countries", is_json=True, keeps_spaces=True)
INTERVENTION_TYPES = ListColumn("intervention_types", is_json=True, keeps_spaces=True)

# List columns that have a dimension and a bridge table.
BRIDGED_LISTS = (PHASES, CONDITIONS, COUNTRIES, INTERVENTION_TYPES)

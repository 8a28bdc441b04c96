"""Strict JSON parsing.

Spark's parser stops after the first value, so it accepts ``["a"] and more`` as an array. To detect
trailing content, the input is wrapped in an envelope with exactly two entries: an array containing
the input, and a sentinel (``_SEAL``). Both keys are random, so input that closes the array early
can only drop the sentinel or add an entry, and either fails validation.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    size,
    try_parse_json,
    when,
)

# Spark requires this session config to parse objects with duplicate keys as variants.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_CONTENT, _SEAL = (f"k{uuid.uuid4().hex[:16]}" for _ in range(2))


def parse_envelope(json_col: Column | str, value_type: str) -> Column:
    """Wrap ``json_col`` and parse it once. Get the value with :func:`extract_envelope_value`."""
    prefix = f'{{"{_CONTENT}":{{"{_CONTENT}":['
    suffix = f'],"{_SEAL}":[]}}}}'
    wrapped = concat(lit(prefix), json_col, lit(suffix))
    return from_json(
        wrapped, f"{_envelope_field(value_type)}, misfit string", _STRICT_JSON_OPTIONS
    )


def extract_envelope_value(envelope: Column, value_type: str) -> Column:
    """Return the value in ``envelope``, or null for malformed JSON or a top-level type mismatch.

    The typed parser stops at the first nested field that does not match the schema. Those records
    are reparsed as variants so that only the mismatched field becomes null.
    """
    fallback_envelope = try_parse_json(envelope["misfit"]).try_cast(
        f"struct<{_envelope_field(value_type)}>"
    )
    return when(envelope["misfit"].isNull(), _extract_single_value(envelope)).otherwise(
        _extract_single_value(fallback_envelope)
    )


def parse_string_array_strict(json_col: Column | str) -> Column:
    """Parse a JSON array as strings. May parse the input repeatedly, so use it for rare values."""
    return _extract_single_value(parse_envelope(json_col, "array<string>"))


def _envelope_field(value_type: str) -> str:
    return f"{_CONTENT} map<string, array<{value_type}>>"


def _extract_single_value(envelope: Column) -> Column:
    entries = envelope[_CONTENT]
    is_valid_envelope = (size(entries) == 2) & map_contains_key(entries, _SEAL)
    return when(
        is_valid_envelope & (size(entries[_CONTENT]) == 1), get(entries[_CONTENT], 0)
    )

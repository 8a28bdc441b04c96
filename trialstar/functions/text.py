"""String cleaning, normalization and label lookup."""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    when,
)

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c) == "Zs"
)

_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"

# Maps accented lowercase Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0x00C0, 0x0250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing Unicode spaces from ``text``."""
    # Fast path: ASCII text can only contain the regular space, which is several times cheaper to trim.
    return when(_is_ascii(text), trim(text)).otherwise(btrim(text, lit(SPACE_CHARS)))


def remove_newlines_sql(text: str) -> str:
    """Build SQL that replaces line feeds in ``text`` with spaces and removes carriage returns."""
    # Check first: contains() takes a third of the time of replace(), and line breaks are rare.
    has_newline = rf"contains({text}, '\n') OR contains({text}, '\r')"
    return rf"if({has_newline}, replace(replace({text}, '\n', ' '), '\r', ''), {text})"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(null_if_empty(text), lit(default))


def lookup_label(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Map ``code`` to its label. Unmapped codes and nulls are returned unchanged."""
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return coalesce(try_element_at(label_map, code), code)


def match_key(name: Column | str) -> Column:
    """Build a lowercase, alphanumeric-only match key from ``name``. Accents are preserved."""
    return regexp_replace(lower(name), _NOT_ALPHANUMERIC, "")


def normalize_words(name: Column | str) -> Column:
    """Tokenize ``name`` into lowercase words without Latin accents, preserving word order."""
    lowercased = lower(name)
    unaccented = translate(
        lowercased, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    normalized = when(_is_ascii(name), lowercased).otherwise(unaccented)
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _is_ascii(text: Column | str) -> Column:
    return length(text) == octet_length(text)

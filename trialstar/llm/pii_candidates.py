"""Strict PII patterns, high-recall candidate generation and span feature extraction.

All patterns run in linear time, even on long runs of letters or digits.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A text span in code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


_DIGITS = re.compile("[0-9]+")
_STRICT_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_STRICT_EMAIL_AT_BOUNDARY = re.compile(rf"(?<![A-Za-z0-9._%+-]){_STRICT_EMAIL.pattern}")
_STRICT_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_STRICT_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_STRICT_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r"@| at |[\[(]at[\])]")
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_DOMAIN = re.compile(rf" ?[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}")
_LOCAL_PART = re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?$")
_MAX_LOCAL_PART_LENGTH = 65
_IPV6_CANDIDATE = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
_DIGIT_SEPARATOR = re.compile(r"[  ./()-]{1,3}")
_MAX_DIGITS = 19

# Keywords that typically precede each kind of PII, or a non-PII number ("harmless").
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "host", "server", "address", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "harmless": (
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "serial",
        "id",
        "total",
        "ref",
    ),
}
_CONTEXT_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(words)})\b\D{{0,12}}$")
    for kind, words in CONTEXT_KEYWORDS.items()
}
_CONTEXT_CHARS = 32
_YEAR = r"(?:19|20)\d\d"
_DAY_AND_MONTH = r"[0-3]?\d[-./][0-3]?\d"
_DATE = re.compile(
    rf"(?<!\d)(?:{_YEAR}[-./]{_DAY_AND_MONTH}|{_DAY_AND_MONTH}[-./]{_YEAR})(?!\d)"
)
_FILE_EXTENSIONS = (".png", ".jpg", ".gif", ".svg", ".webp", ".js", ".css")


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost strict matches for each PII kind, skipping those that fail validation."""
    if "@" in text:
        end = 0
        # An address can start mid-word only where the previous match ended.
        while match := _STRICT_EMAIL.match(
            text, end
        ) or _STRICT_EMAIL_AT_BOUNDARY.search(text, end):
            end = match.end()
            yield Span("email", *match.span())
    if not _DIGITS.search(text):
        return
    for match in _STRICT_IP.finditer(text):
        if all(map(_is_valid_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _STRICT_CARD.finditer(text):
        digits = "".join(_DIGITS.findall(match[0]))
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _STRICT_PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    for at in _AT.finditer(text):
        if domain := _DOMAIN.match(text, at.end()):
            if local_part := _LOCAL_PART.search(
                text, max(at.start() - _MAX_LOCAL_PART_LENGTH, 0), at.start()
            ):
                yield Span("email", local_part.start(), domain.end())
    if ":" in text:
        yield from (
            Span("ip", *match.span()) for match in _IPV6_CANDIDATE.finditer(text)
        )
    yield from _find_number_candidates(text)


def extract_span_features(text: str, span: Span) -> list[int]:
    """Encode a candidate's format and surrounding context as small integer features."""
    value = text[span.start : span.end]
    after = text[span.end : span.end + 2]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    lengths = list(map(len, groups)) or [0]
    format_features = [
        KINDS.index(span.kind),
        len(value),
        len(digits),
        len(groups),
        *(lengths[0], lengths[-1], min(lengths), max(lengths)),
        *map(value.count, " -./():@+"),
        int(digits[:1] or 0),
        passes_luhn(digits),
        all(map(_is_valid_octet, groups)),
        "::" in value,
        "dot" in value,
        "at]" in value or "at)" in value,
        value[-2:].isalpha() and not value.endswith(_FILE_EXTENSIONS),
        bool(_DATE.search(value)),
    ]
    context_features = [
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:])),
        bool(_CONTEXT_PATTERNS[span.kind].search(before)),
        bool(_CONTEXT_PATTERNS["harmless"].search(before)),
    ]
    return list(map(int, format_features + context_features))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield every run of adjacent digit groups, once for each PII kind its length allows."""
    window: deque[tuple[int, int]] = deque(maxlen=_MAX_DIGITS)
    for group in _DIGITS.finditer(text):
        if window and not _DIGIT_SEPARATOR.fullmatch(text, window[0][1], group.start()):
            window.clear()
        window.appendleft(group.span())
        n_digits, end = 0, group.end()
        for n_groups, (start, group_end) in enumerate(window, 1):
            n_digits += group_end - start
            if n_digits > _MAX_DIGITS:
                break
            if n_groups == 4 and text.count(".", start, end) == 3:
                yield Span("ip", start, end)
            if n_digits >= 13:
                yield Span("card", start, end)
            if 7 <= n_digits <= 15:
                prefix = text[start - 1 : start]
                include_prefix = (
                    prefix == "+" or prefix == "(" and ")" in text[start:end]
                )
                yield Span("phone", start - include_prefix, end)


def _is_valid_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _character_class(character: str) -> int:
    """Classify a character from 0 (definite boundary) to 5 (likely continuation of a value)."""
    if not character.strip():
        return 0
    if character.isalnum():
        return 5 if character.isdigit() else 2
    return 4 if character in "+()" else 3 if character in "-./" else 1

"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

# Every identifier contains a match of this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = (
    r"[@+0-9](?:(?<=@)|(?<=\+)[0-9]|\.[0-9]+\.[0-9]|(?:[\x20-]?[0-9]){13})"
)

# The trailing alternatives in the email and IP patterns consume runs in which no match can start.
# They do not affect the result, but keep the search linear on long runs of letters or digits.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+))|[0-9]+"),
    "card": re.compile(r"([0-9]([\x20-]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
}


class Span(NamedTuple):
    """A range of text in code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, for each type in turn."""
    return [
        Span(pii_type, *match.span())
        for pii_type in PII_TYPES
        if pii_type != "email" or "@" in text
        for match in _PATTERNS[pii_type].finditer(text)
        if match[1] and _is_valid(pii_type, match[1])
    ]


def _is_valid(pii_type: str, value: str) -> bool:
    if pii_type == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = [int(char) for char in value if char.isdigit()]
    if pii_type == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15

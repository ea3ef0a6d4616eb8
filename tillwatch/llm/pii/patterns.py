"""Base PII detectors: strict regexes with validity checks, whose matches are always redacted."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

# Spans with the same start offset are sorted in this order.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return "".join(filter("0123456789".__contains__, value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_ipv4(value: str) -> bool:
    parts = [part.lstrip("0") or part[:1] for part in value.split(".")]
    return len(parts) == 4 and all(
        p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts
    )


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


# Matching starts only at the beginning of a run of leading characters or at the end of the previous
# match, and possessive quantifiers prevent backtracking. This finds the same leftmost matches as
# the unoptimized patterns, in linear time.
_BASE_RULES = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda value: True,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), is_ipv4),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
BASE_KINDS = tuple(_BASE_RULES)


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    for kind, (pattern, is_valid) in _BASE_RULES.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())

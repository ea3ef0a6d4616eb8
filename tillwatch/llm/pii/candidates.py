"""High-recall generation of candidate PII spans, and feature extraction for scoring them."""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterator

import regex

from tillwatch.llm.pii.patterns import KINDS, Span, extract_digits, is_ipv4, passes_luhn

# Lines that do not match this pattern contain no base matches or candidates.
PREFILTER_PATTERN = r"[0-9@=:_]|[A-Z]{12}|[a-z][A-Z]|[\[(][Aa][Tt][\])]| (?:dot|DOT) "

_AT = r"(?:@| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
# The first capture group of each pattern is the span.
_CANDIDATE_REGEXES = [
    ("email", rf"(?i)(?<![\w.%+-])([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++)"),
    ("ip", r"(?i)(?<![\w:])([0-9a-f]{1,4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})(?!\w)"),
    (
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?))\b",
    ),
    ("secret", r"""[=:] ?["']?+(\w[\w+/!@#$%^&*.-]{4,}\w)"""),
    (
        "secret",
        r"(?<![\w-])(?=[A-Za-z-]++[0-9_]|[0-9]|.[a-z-]*+[A-Z])([A-Za-z0-9_-]{16,}+)(?!\w)",
    ),
]
_PATTERNS = [(kind, regex.compile(pattern)) for kind, pattern in _CANDIDATE_REGEXES]

# Valid digit counts for each numeric kind.
_DIGIT_COUNT_RANGES = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "ssn": range(9, 10),
}
_MAX_DIGIT_GROUPS = 6
_DIGIT_GROUP = regex.compile(r"[+(]?([0-9]++)")
_GROUP_SEPARATOR = regex.compile(r"\)?[ ./-]?")

# Keywords that often precede a value, grouped by the kind they indicate.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write correo courriel",
    "ip": "ip host address server client login",
    "card": "card visa mastercard amex credit tarjeta carte karte",
    "phone": "phone tel call mobile fax telefon teléfono téléphone",
    "ssn": "ssn social security",
    "iban": "iban account konto cuenta compte",
    "secret": "password passwd pwd secret token key apikey bearer passwort contraseña",
    "impersonal": "order invoice isbn serial tracking ticket sku version build commit sha checksum",
}
_CONTEXT_KEYWORD_SETS = [set(words.split()) for words in CONTEXT_KEYWORDS.values()]
# Prefixes of common access key formats.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

_CONTEXT_CHARS = 32
_LETTERS = regex.compile(r"\p{L}+")
_NUMBER = regex.compile(r"[0-9]+")
_DATE = regex.compile(
    r"(?:19|20)\d\d([-/.])\d\d\1\d\d(?!\d)|(?<!\d)\d\d([-/.])\d\d\2(?:19|20)\d\d"
)
_HEXADECIMAL = regex.compile(r"[0-9a-fA-F:-]+")
_TLD_SUFFIX = regex.compile(rf"(?ir){_DOT}[a-z]{{2,6}}\Z")
_NEIGHBOUR_CHARS = " .,-/:=\"'+()$#"


def _find_numeric_spans(line: str) -> Iterator[Span]:
    """Yield each short run of adjacent digit groups, once per kind that allows its digit count."""
    groups: deque[regex.Match] = deque(maxlen=_MAX_DIGIT_GROUPS)
    for last in _DIGIT_GROUP.finditer(line):
        if groups and not _GROUP_SEPARATOR.fullmatch(
            line, groups[-1].end(), last.start()
        ):
            groups.clear()
        groups.append(last)
        n_digits = 0
        for first in reversed(groups):
            n_digits += first.end(1) - first.start(1)
            for kind, allowed_counts in _DIGIT_COUNT_RANGES.items():
                if n_digits in allowed_counts:
                    yield Span(kind, first.start(), last.end())


def find_candidates(line: str) -> Iterator[Span]:
    """Yield the candidate PII spans in a line. Spans may overlap, and many are false positives."""
    yield from _find_numeric_spans(line)
    for kind, pattern in _PATTERNS:
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(line))


def _passes_mod97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _encode_neighbour_char(char: str) -> int:
    """Encode a character's category as an integer: digit, letter, blank or a specific symbol."""
    if char.isalnum():
        return -3 if char.isdigit() else -2
    return _NEIGHBOUR_CHARS.find(char or " ")


def features(line: str, span: Span) -> list[float]:
    """Extract the format and context features of a span."""
    kind, start, end = span
    value = line[start:end]
    before = line[max(start - _CONTEXT_CHARS, 0) : start]
    after = line[end : end + 2]
    digits = extract_digits(value)
    char_counts = Counter(value)
    group_lengths = [len(group) for group in _NUMBER.findall(value)] or [0]
    prev_words = _LETTERS.findall(before.lower())[::-1][:3]
    format_features = [
        *(kind == known_kind for known_kind in KINDS),
        len(value),
        len(digits),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isdigit, str.islower, str.isupper)
        ),
        *(char_counts[char] for char in " -./:_@+"),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        value[0] == "+",
        value[0] == "0",
        char_counts["("],
        char_counts["("] != char_counts[")"],
        -sum(n * math.log2(n / len(value)) for n in char_counts.values()) / len(value),
        kind == "card" and passes_luhn(digits),
        kind == "iban" and _passes_mod97(value),
        kind == "email" and bool(_TLD_SUFFIX.match(value)),
        is_ipv4(value),
        bool(_DATE.search(value)),
        bool(_HEXADECIMAL.fullmatch(value)),
        value.startswith(KEY_PREFIXES),
    ]
    context_features = [
        *map(
            _encode_neighbour_char, (before[-1:], before[-2:-1], after[:1], after[1:])
        ),
        *(
            next((i for i, w in enumerate(prev_words) if w in keywords), 3)
            for keywords in _CONTEXT_KEYWORD_SETS
        ),
    ]
    return format_features + context_features

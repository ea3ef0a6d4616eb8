"""Definitions of the three feeds: their fields, cleaning functions and validation rules.

Readers, silver, the quarantine and the rule metrics are all derived from these declarations.
Field order matters: it sets the column order of delimited files and the precedence of
validation errors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column

from tillwatch import vocabulary as words
from tillwatch.functions.cleaning import (
    lower_code,
    parse_amount,
    parse_date,
    trimmed,
    upper_code,
)
from tillwatch.operators.quality import Rule

Cleaner = Callable[[str], Column]


@dataclass(frozen=True)
class Field:
    """A source field. ``narrow`` means that its rule only accepts values of a few bytes."""

    name: str
    clean: Cleaner
    rule: Rule
    narrow: bool = False
    is_coded: bool = False


@dataclass(frozen=True, eq=False)
class Feed:
    """A source of records, keyed by their first field.

    ``possible_ids`` is an upper bound on the silver table's row count, if the ID format sets one.
    """

    name: str
    fields: tuple[Field, ...]
    possible_ids: int | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def has_valid_key(self) -> str:
        """A SQL predicate matching cleaned rows with a well-formed key."""
        return f"NOT {self.fields[0].rule.broken}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def rules(self) -> list[Rule]:
        return [field.rule for field in self.fields]

    @property
    def text_schema(self) -> str:
        """The DDL schema of a raw record, with every field typed as a string."""
        return ", ".join(f"{column} string" for column in self.columns)

    def allowing(self, **allowed_codes: Sequence[str]) -> Feed:
        """Return a copy with new allowed values for the given enum fields, where present."""

        def override_codes(field: Field) -> Field:
            if field.name not in allowed_codes:
                return field
            if not field.is_coded:
                raise ValueError(
                    f"The rule of {field.name} has no list of allowed values"
                )
            error_conditions = {
                **field.rule.faults,
                **_invalid_code_conditions(field.name, allowed_codes[field.name]),
            }
            return replace(field, rule=Rule(field.rule.name, error_conditions))

        return replace(self, fields=tuple(map(override_codes, self.fields)))


def _required_text_field(name: str) -> Field:
    return Field(
        name, trimmed, Rule(f"valid_{name}", {f"{name}_null": f"{name} IS NULL"})
    )


def _pattern_field(name: str, pattern: str, cleaner: Cleaner = trimmed) -> Field:
    error_conditions = {
        f"{name}_null": f"{name} IS NULL",
        f"invalid_{name}": rf"{name} NOT RLIKE r'\A{pattern}\z'",
    }
    return Field(name, cleaner, Rule(f"valid_{name}", error_conditions))


def _invalid_code_conditions(name: str, codes: Sequence[str]) -> dict[str, str]:
    if not codes or not all(
        re.fullmatch(r"\w{1,16}", code, re.ASCII) for code in codes
    ):
        raise ValueError(
            f"{name} needs codes of 1 to 16 letters or digits, not {codes!r}"
        )
    return {f"invalid_{name}": f"{name} NOT IN ({', '.join(map(repr, codes))})"}


def _enum_field(
    name: str,
    codes: Sequence[str],
    cleaner: Cleaner = lower_code,
    *,
    optional: bool = False,
    rule_name: str | None = None,
) -> Field:
    error_conditions = {} if optional else {f"{name}_null": f"{name} IS NULL"}
    rule = Rule(
        rule_name or f"valid_{name}",
        error_conditions | _invalid_code_conditions(name, codes),
    )
    return Field(name, cleaner, rule, narrow=True, is_coded=True)


def _date_field(name: str) -> Field:
    rule = Rule(f"valid_{name}", {f"invalid_{name}": f"{name} IS NULL"})
    return Field(name, parse_date, rule, narrow=True)


_POSITIVE_AMOUNT_RULE = Rule(
    "valid_amount",
    {"amount_null_or_invalid": "amount IS NULL", "amount_not_positive": "amount <= 0"},
)
_REVERSAL_REFERENCE_RULE = Rule(
    "valid_reversal_reference",
    {
        "reversal_without_reference_id": (
            f"transaction_type = '{words.REVERSAL}' AND reference_id IS NULL"
        )
    },
)

TRANSACTIONS = Feed(
    "transactions",
    (
        _pattern_field("transaction_id", words.TRANSACTION_ID_PATTERN),
        _pattern_field("user_id", words.USER_ID_PATTERN),
        _pattern_field("merchant_id", words.MERCHANT_ID_PATTERN),
        _enum_field("channel", words.CHANNELS),
        _enum_field("transaction_type", words.TRANSACTION_TYPES),
        Field("amount", parse_amount, _POSITIVE_AMOUNT_RULE, narrow=True),
        _enum_field("currency", words.CURRENCIES, upper_code),
        _date_field("transaction_date"),
        _enum_field("status", words.TRANSACTION_STATUSES),
        Field("reference_id", trimmed, _REVERSAL_REFERENCE_RULE),
    ),
)

MERCHANTS = Feed(
    "merchants",
    (
        _pattern_field("merchant_id", words.MERCHANT_ID_PATTERN),
        _required_text_field("merchant_name"),
        _enum_field("category", words.MERCHANT_CATEGORIES),
        _enum_field("country", words.COUNTRIES, upper_code),
        _date_field("affiliation_date"),
        _enum_field(
            "status", words.MERCHANT_STATUSES, rule_name="valid_merchant_status"
        ),
        _enum_field("risk_level", words.RISK_LEVELS, optional=True),
    ),
    words.MERCHANT_ID_SPACE_SIZE,
)

USERS = Feed(
    "users",
    (
        _pattern_field("user_id", words.USER_ID_PATTERN),
        _required_text_field("full_name"),
        _required_text_field("document_id"),
        _pattern_field("email", words.EMAIL_PATTERN, lower_code),
        _pattern_field("phone", words.PHONE_PATTERN),
        _enum_field("country", words.COUNTRIES, upper_code),
        _enum_field("segment", words.USER_SEGMENTS, optional=True),
        _date_field("registration_date"),
    ),
    words.USER_ID_SPACE_SIZE,
)

FEEDS = (TRANSACTIONS, MERCHANTS, USERS)


def feeds_with_allowed_codes(**allowed_codes: Sequence[str]) -> tuple[Feed, ...]:
    """Return all feeds with allowed values overridden, e.g. ``currency=["PEN", "BRL"]``."""
    unknown_fields = set(allowed_codes).difference(*(feed.columns for feed in FEEDS))
    if unknown_fields:
        raise ValueError(f"No feed has the fields {sorted(unknown_fields)}")
    return tuple(feed.allowing(**allowed_codes) for feed in FEEDS)


def get_feed(name: str) -> Feed:
    """Look up a feed by name, ignoring case and surrounding whitespace."""
    for feed in FEEDS:
        if feed.name == name.strip().lower():
            return feed
    raise ValueError(
        f"Unknown feed {name!r}; expected one of {[feed.name for feed in FEEDS]}"
    )

"""Extract values from JSON strings that may be truncated or contain unexpected types.

The extractors take and return SQL strings, so they can also be used in persistent views.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, regexp_replace, struct, to_json

# Options that make Spark's JSON parser reject non-standard JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Randomized to avoid collisions with strings in the source data.
_NUMBER_SENTINEL = uuid.uuid4().hex


def valid_json_or_null(json_sql: str) -> str:
    """Return the input if it is a single valid JSON value with no trailing content, else null.

    Spark's path functions stop after the first value, and accept single quotes and unescaped
    control characters. ``try_parse_json`` rejects those, but also rejects duplicate keys, which
    JSON allows.
    """
    is_single_value = (
        f"json_array_length('[' || {json_sql} || ']') = 1"
        f" AND json_array_length('[' || {json_sql} || ',0]') = 2"
    )
    has_standard_strings = (
        rf"""{json_sql} RLIKE r'\A(?:[^"\x27]++|{_STRING_PATTERN})*+\z'"""
    )
    return f"if({is_single_value} AND {has_standard_strings}, {json_sql}, NULL)"


def extract_integer(json_sql: str, path: str) -> str:
    """Extract the quoted or unquoted integer at ``path``; null for any other value."""
    return rf"try_cast(regexp_substr(get_json_object({json_sql}, '{path}'), r'\A-?\d+\z') AS bigint)"


def extract_json(json_sql: str, path: str) -> str:
    """Extract the value at ``path`` as compact JSON, preserving key order; null for JSON null."""
    value = f"get_json_object({json_sql}, '{path}')"
    # get_json_object strips the quotes from a string, which would no longer be valid JSON.
    value_type = f"schema_of_variant(try_variant_get(try_parse_json({json_sql}), '{path}', 'variant'))"
    return f"if({value_type} = 'STRING', to_json(cast({value} AS variant)), {value})"


def parse_json_array(json_sql: str) -> Column:
    """Parse a JSON array into an array of strings; null if the input is not an array."""
    return from_json(expr(json_sql), "array<string>", STRICT_JSON_OPTIONS)


def quote_numbers(json_col: Column) -> Column:
    """Rewrite numbers as sentinel-prefixed strings so ``from_json`` won't parse them as doubles.

    Malformed JSON stays malformed.
    """
    next_number_pattern = (
        rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
    )
    return regexp_replace(json_col, next_number_pattern, f'$1"{_NUMBER_SENTINEL}$2"')


def restore_numbers(value: Column | str) -> Column:
    """Restore the original number literals in a value parsed from :func:`quote_numbers` output."""
    return regexp_replace(value, f'"?{_NUMBER_SENTINEL}([^"]++)"?', "$1")


def to_compact_json(*columns: Column | str) -> Column:
    """Serialize the columns, in order, to a JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})

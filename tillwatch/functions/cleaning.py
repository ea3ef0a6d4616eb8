"""Clean and parse raw string columns. Unparseable values become null and never raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, upper

AMOUNT_TYPE = "decimal(18,2)"

_NUMBER_PATTERN = r"\A-?(?:\d++\.?\d*+|\.\d++)\z"
# Supported date formats: yyyy-MM-dd, yyyyMMdd and dd/MM/yyyy. Year 0 is invalid.
_DATE_PATTERN = r"\A(?:(?!0000)\d{4}(?:-\d\d-\d\d|\d{4})|\d\d/\d\d/(?!0000)\d{4})\z"


def trimmed(column: str) -> Column:
    """Trim surrounding spaces (U+0020 only) and convert empty strings to null."""
    return expr(f"nullif(trim(`{column}`), '')")


def lower_code(column: str) -> Column:
    """Trim and lowercase a code, such as a channel or a status."""
    return lower(trimmed(column))


def upper_code(column: str) -> Column:
    """Trim and uppercase a code, such as a country or a currency."""
    return upper(trimmed(column))


def parse_amount(column: str) -> Column:
    """Parse an amount to two decimal places, keeping only ASCII digits, dots and minus signs.

    Commas are treated as thousands separators, so ``'7.654,20'`` parses as 7.65. Most amounts are
    already plain numbers and skip the stripping step, which costs more than parsing them.
    """
    quoted_col = f"`{column}`"
    stripped_sql = f"regexp_substr(regexp_replace({quoted_col}, '[^0-9.-]+', ''), r'{_NUMBER_PATTERN}')"
    number_sql = (
        f"if({quoted_col} RLIKE r'{_NUMBER_PATTERN}', {quoted_col}, {stripped_sql})"
    )
    return expr(f"try_cast({number_sql} AS {AMOUNT_TYPE})")


def parse_date(column: str) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd, dd/MM/yyyy or yyyyMMdd.

    The separator determines the format. Trying the formats in turn would cost a JVM exception
    for each failed attempt.
    """
    quoted_col = f"`{column}`"

    def to_iso_sql(year_pos: int, month_pos: int, day_pos: int) -> str:
        parts = ((year_pos, 4), (month_pos, 2), (day_pos, 2))
        return " || '-' || ".join(
            f"substr({quoted_col}, {pos}, {length})" for pos, length in parts
        )

    return expr(f"""try_cast(CASE
            WHEN {quoted_col} NOT RLIKE r'{_DATE_PATTERN}' THEN NULL
            WHEN contains({quoted_col}, '-') THEN {quoted_col}
            WHEN contains({quoted_col}, '/') THEN {to_iso_sql(7, 4, 1)}
            ELSE {to_iso_sql(1, 5, 7)}
        END AS date)""")

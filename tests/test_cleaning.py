"""Tests for cleaning and parsing raw string fields. The malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tests.support.faults import settings
from tillwatch.functions.cleaning import (
    lower_code,
    parse_amount,
    parse_date,
    trimmed,
    upper_code,
)

VALID_AMOUNTS = {
    "120.50": "120.50",
    " $2,300.405 ": "2300.41",
    "-0.005": "-0.01",
    "0.004": "0.00",
    "5.": "5.00",
    ".5": "0.50",
    "7.654,20": "7.65",
    "1e3": "13.00",
    "(41.60)": "41.60",
    "0" * 60 + "7." + "4" * 60: "7.44",
    "9999999999999999.994": "9999999999999999.99",
}
INVALID_AMOUNTS = (
    "9999999999999999.995",
    "1" * 50,
    "4-",
    "--4",
    "1.2.3",
    ".",
    "-",
    "n/a",
    "１２",
    "",
)

VALID_DATES = {
    "2024-02-29": date(2024, 2, 29),
    "01/02/2025": date(2025, 2, 1),
    "20251231": date(2025, 12, 31),
    "1582-10-10": date(1582, 10, 10),
}
INVALID_DATES = (
    *("2025-02-29", "31/04/2025", "20251301", "0000-01-01", "01/01/0000", "00000101"),
    *(
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "2025/01/05",
        "05-01-2025",
        "2025-0105",
    ),
    *("2025-01-05T00:00", "２０２５０１０５", "202501051", "2025", ""),
)

CASES = {
    trimmed: {" a  B ": "a  B", "\ta ": "\ta ", "": None, "   ": None},
    lower_code: {" WEB": "web", "ÉSTANDAR ": "éstandar", " ": None},
    upper_code: {"pen ": "PEN", "perú": "PERÚ", "": None},
    parse_amount: {text: Decimal(value) for text, value in VALID_AMOUNTS.items()}
    | dict.fromkeys(INVALID_AMOUNTS),
    parse_date: VALID_DATES | dict.fromkeys(INVALID_DATES),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("clean", CASES)
def test_text_is_cleaned_without_errors(spark, clean, ansi):
    expected = CASES[clean] | {None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert dict(df.select("text", clean("text")).collect()) == expected


def _reference_parse_amount(text: str) -> Decimal | None:
    try:
        amount = Decimal("".join(char for char in text if char in "0123456789.-"))
        rounded = amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return rounded if abs(rounded) < 10**16 else None


def _reference_parse_date(text: str) -> date | None:
    for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%Y%m%d"):
        try:
            parsed = datetime.strptime(text, date_format).date()
        except ValueError:
            continue
        if parsed.strftime(date_format.replace("%Y", f"{parsed.year:04d}")) == text:
            return parsed
    return None


@pytest.mark.parametrize(
    ("clean", "plain"),
    [(parse_amount, _reference_parse_amount), (parse_date, _reference_parse_date)],
)
def test_parsing_matches_python_reference_on_fuzzed_input(spark, clean, plain):
    rng = random.Random(11)

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", *"0123456789.-/, e٣"])
            + text[pos + rng.randrange(2) :]
        )

    texts = {mutate(mutate(text)) for text in CASES[clean] for _ in range(500)}
    expected = {text: plain(text) for text in texts}
    assert len(set(expected.values())) > 100
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert dict(df.select("text", clean("text")).collect()) == expected

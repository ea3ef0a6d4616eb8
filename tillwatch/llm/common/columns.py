"""Column expression helpers for text and rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    regexp_count,
    split,
    struct,
    transform,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"\S+")).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after its first ``count`` words."""
    return array_join(F.slice(split(text, r"(?<=\S)(?=\s)"), 1, count.cast("int")), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]

"""Pack several text columns into one to reduce row size in a sort or shuffle.

Each column adds eight bytes plus padding to a row, which is more than a short code itself takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_SEPARATOR, _NULL = "chr(31)", "chr(30)"


def pack_text_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace text columns with a delimited string, or an array where that would not round-trip."""
    columns_sql = ", ".join(columns)
    coalesced_sql = ", ".join(f"coalesce({column}, {_NULL})" for column in columns)
    can_concat = (
        f"is_valid_utf8(_text) AND NOT contains(_text, {_SEPARATOR})"
        f" AND NOT contains(_text, {_NULL})"
    )
    return (
        rows.withColumn("_text", expr(f"concat_ws(' ', {columns_sql})"))
        .withColumn(
            "_joined",
            expr(f"if({can_concat}, concat_ws({_SEPARATOR}, {coalesced_sql}), NULL)"),
        )
        .withColumn("_listed", expr(f"if(_joined IS NULL, array({columns_sql}), NULL)"))
        .drop("_text", *columns)
    )


def unpacked(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse :func:`pack_text_columns` byte for byte, placing the restored columns last."""

    def decode_value(i: int) -> Column:
        return expr(
            f"if(_listed IS NULL AND _values[{i}] = {_NULL}, NULL, _values[{i}])"
        )

    return (
        rows.withColumn(
            "_values", expr(f"coalesce(_listed, split(_joined, {_SEPARATOR}))")
        )
        .withColumns({column: decode_value(i) for i, column in enumerate(columns)})
        .drop("_joined", "_listed", "_values")
    )

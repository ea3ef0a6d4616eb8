"""Run a query on a few hand-written records and format its rows as compact strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support.records import (
    TABLE_COLUMNS,
    append_rows,
    make_raw_rows,
    make_reversal,
    transaction,
)


class Case:
    """A test data directory containing the given tables, with all other tables empty.

    Feed records without ingestion metadata are treated as a single source file.
    """

    def __init__(
        self, spark: SparkSession, folder: Path, **tables: Iterable[dict]
    ) -> None:
        rows_by_table = {
            name: list(tables.get(name.removeprefix("raw_"), ()))
            for name in TABLE_COLUMNS
        }
        for name, records in rows_by_table.items():
            if name.startswith("raw_") and records and "landed_at" not in records[0]:
                rows_by_table[name] = make_raw_rows(records)
        self._spark = spark
        self.data_dir = append_rows(folder, **rows_by_table)

    def lines(self, query: Callable[..., DataFrame], columns: str = "*") -> list[str]:
        """Run the query and return its rows as sorted, space-delimited strings with ``-`` for null."""
        rows = query(self._spark, self.data_dir).select(columns.split()).collect()
        return sorted(
            " ".join("-" if value is None else str(value) for value in row)
            for row in rows
        )


def make_transactions(
    start: int, count: int, reversals: int = 0, **fields: str | None
) -> list[dict]:
    """Build ``count`` transactions numbered from ``start``; the first ``reversals`` are reversals."""
    return [
        (
            make_reversal(number, of=0, **fields)
            if number < start + reversals
            else transaction(number, **fields)
        )
        for number in range(start, start + count)
    ]


def make_event(
    event_id: int, details: str | None, flow: str | None = "silver.users", **fields
) -> dict:
    return {
        "event_id": event_id,
        "event_time": datetime(2025, 1, 1, 23, 59),
        "event_type": "flow_progress",
        "origin": {"update_id": "run", "flow_name": flow},
        "severity": "INFO",
        "message": "text",
        "details": details,
    } | fields

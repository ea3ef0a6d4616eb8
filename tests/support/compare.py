"""Run the reference SQL in DuckDB and compare results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support.records import create_arrow_table
from tillwatch.feeds import FEEDS
from tillwatch.jobs.names import GOLD_TABLES
from tillwatch.queries import sql


def run_reference_sql(
    name: str, data_dir: str | None = None, **tables: Iterable[dict]
) -> list[dict]:
    """Run the named SQL statement on a data directory or in-memory tables and return its rows."""
    with duckdb.connect() as connection:
        query = sql.statement(name)
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            if path.stem in query:
                connection.register(path.stem, pq.read_table(path))
        for table, rows in tables.items():
            connection.register(table, create_arrow_table(table, rows))
        result = connection.sql(query)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def expected_report(raw_tables: dict[str, list[dict]]) -> list[dict]:
    """Build the expected ingestion report for the raw tables using each table's reference SQL."""

    def summarize_rows(
        name: str, layer: str, rows: list[dict], checksum_column: str | None = None
    ) -> dict:
        checksum = (
            sum(row[checksum_column] for row in rows)
            if checksum_column and rows
            else None
        )
        return dict(
            table_name=name, layer=layer, row_count=len(rows), amount_checksum=checksum
        )

    def summarize_query(
        name: str, layer: str, checksum_column: str | None = None
    ) -> dict:
        return summarize_rows(
            name, layer, run_reference_sql(name, **raw_tables), checksum_column
        )

    report = [summarize_query("quarantine_consolidated", "silver")]
    for feed in FEEDS:
        checksum_column = "amount" if "amount" in feed.columns else None
        report += [
            summarize_rows(
                f"bronze_{feed.name}", "bronze", raw_tables[f"raw_{feed.name}"]
            ),
            summarize_query(f"silver_{feed.name}", "silver", checksum_column),
            summarize_query(f"quarantine_{feed.name}", "silver"),
        ]
    gold_names = [name.replace(".", "_") for name in GOLD_TABLES]
    return report + [
        summarize_query(name, "gold", "total_amount") for name in gold_names
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple((key, _to_hashable(value[key])) for key in sorted(value))
    return value


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order, including duplicates. Numbers are compared exactly."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_hashable,
                collect_rows(data) if isinstance(data, DataFrame) else data,
            )
        )
        for data in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {extra[:3]}\n"
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )

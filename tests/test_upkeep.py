"""Tests for full refresh, catalog publishing, compaction and PII erasure. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_rows_equal,
    run_reference_sql,
    expected_report,
    collect_rows,
)
from tests.support.faults import crash_at
from tests.support.records import (
    append_rows,
    make_raw_rows,
    merchant,
    read_raw_tables,
    split_at_cutoff,
    read_table_rows,
    transaction,
    user,
)
from tillwatch.feeds import feeds_with_allowed_codes
from tillwatch.jobs import catalog, upkeep
from tillwatch.jobs.alerts import update_alerts
from tillwatch.jobs.ingestion import ingest_raw_tables
from tillwatch.jobs.names import APPENDED_TABLES, SERVED_OBJECTS, object_name
from tillwatch.jobs.semantic import SemanticLayer, Silver
from tillwatch.plans.access import MASK, PERSONAL_COLUMNS
from tillwatch.queries import upkeep as queries
from tillwatch.queries.ingestion import full_refresh_after_rule_change
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.streaming.run_log import EVENT_LOG

CUTOFF = datetime(2025, 3, 1)


def test_full_refresh_is_atomic(spark, lake, tmp_path):
    def read_currencies(table: str) -> list[str]:
        df = spark.newSession().sql(
            f"SELECT currency FROM {catalog.catalog_name('rules', table)}"
        )
        return sorted(code for (code,) in df.collect())

    records = [transaction(1, currency="BRL"), transaction(2, currency="ARS")]
    input_dir = append_rows(
        tmp_path / "in",
        raw_transactions=make_raw_rows(records),
        raw_users=[],
        raw_merchants=[],
    )
    ingest_raw_tables(input_dir, lake, feeds_with_allowed_codes(currency=["BRL"]))
    SemanticLayer(lake).build(Silver.stored_in(lake))
    catalog.publish(lake, "rules")

    with crash_at("1/gold/risk_kpis/v00000000", after_publishing=True):
        ingest_raw_tables(input_dir, lake, full_refresh=True)
    assert Lakehouse(spark, lake.root.path).generation == 0
    assert read_currencies("silver.transactions") == ["BRL"]

    ingest_raw_tables(input_dir, lake, full_refresh=True)
    assert read_currencies("gold.fact_transactions") == ["ARS"]
    append_rows(
        tmp_path / "in",
        raw_transactions=make_raw_rows(map(transaction, (1, 2, 3)), "2025-02-01"),
    )
    ingest_raw_tables(input_dir, Lakehouse(spark, lake.root.path))
    assert (
        read_currencies("silver.transactions")
        == read_currencies("gold.risk_kpis")
        == ["ARS", "PEN"]
    )
    superseded_dirs = {folder.relative_to(lake.root) for folder in lake.superseded()}
    assert {
        "generations/1",
        "bronze/transactions",
        "checkpoints/silver.transactions",
    } <= superseded_dirs
    assert not superseded_dirs & {"generations/2", "observability/flow_events"}


def test_full_refresh_applies_current_rules(spark, odd_dir):
    raw_tables = read_raw_tables(odd_dir)
    reports_df = full_refresh_after_rule_change(spark, odd_dir)
    assert reports_df.count() == 42
    for run_no, raw in ((2, split_at_cutoff(raw_tables, CUTOFF)[0]), (3, raw_tables)):
        assert_rows_equal(
            reports_df.filter(f"run_no = {run_no}").drop("run_no"), expected_report(raw)
        )


@pytest.mark.parametrize(
    "codes", [{"amount": ["1"]}, {"colour": ["red"]}, {"currency": ["x'y"]}]
)
def test_allowed_code_overrides_reject_invalid_fields_and_codes(codes):
    with pytest.raises(ValueError):
        feeds_with_allowed_codes(**codes)


def test_new_session_reads_current_rows_of_all_published_objects(spark, odd_dir):
    raw_tables = read_raw_tables(odd_dir)
    events = read_table_rows(odd_dir, "flow_events")

    def build_expected_row(name: str) -> dict:
        layer = name.partition(".")[0]
        published_name = object_name(name)
        before, after = (
            raw.get(published_name.replace("bronze", "raw"))
            or run_reference_sql(published_name, flow_events=events, **raw)
            for raw in (split_at_cutoff(raw_tables, CUTOFF)[0], raw_tables)
        )
        checksum_column = (
            "amount" if published_name == "silver_transactions" else "total_amount"
        )
        return {
            "layer": layer,
            "object_name": published_name,
            "previous_row_count": len(before),
            "row_count": len(after),
            "amount_checksum": (
                sum(row[checksum_column] for row in after)
                if checksum_column in after[0]
                else None
            ),
        }

    assert_rows_equal(
        queries.catalog_publish_run(spark, odd_dir),
        list(map(build_expected_row, SERVED_OBJECTS)),
    )


def test_compaction_preserves_data_and_supports_later_incremental_runs(spark, tmp_path):
    lake = Lakehouse(spark)

    def ingest_day(day: int, *transaction_numbers: int) -> None:
        records = [
            *map(transaction, transaction_numbers),
            transaction(90 + day, amount="0"),
        ]
        feeds = {
            "raw_transactions": records,
            "raw_users": [user(day)],
            "raw_merchants": [merchant(day)],
        }
        raw_tables = {
            name: make_raw_rows(feed_records, f"2025-01-0{day}")
            for name, feed_records in feeds.items()
        }
        ingest_raw_tables(append_rows(tmp_path, **raw_tables), lake)

    def read_all_rows() -> list[dict]:
        return [
            row
            for table in upkeep.DEFAULT_COMPACTION_TABLES
            for row in collect_rows(lake.appended(table).read())
        ]

    ingest_day(1, 1, 2)
    SemanticLayer(lake).build(Silver.stored_in(lake))
    with crash_at("silver/transactions/batch-00000001", after_publishing=False):
        ingest_day(2, 3)
    with pytest.raises(RuntimeError, match="did not complete"):
        upkeep.compact(lake)
    ingest_raw_tables(str(tmp_path), lake)

    rows_before = read_all_rows()
    with crash_at("silver/transactions/_rewritten-00000001", after_publishing=True):
        upkeep.compact(lake)
    assert_rows_equal(read_all_rows(), rows_before)
    assert {row.files_after for row in upkeep.compact(lake).collect()} == {1}
    assert (
        len(list(Path(lake.appended(EVENT_LOG).location.path).rglob("*.parquet"))) == 1
    )

    ingest_day(3, 1, 3, 4, 91)
    SemanticLayer(lake).refresh(Silver.stored_in(lake))
    for name in ("gold.risk_kpis", "gold.fact_transactions"):
        assert lake.tables()[name].read().select("transaction_count").collect() == [
            (4,)
        ]
    with pytest.raises(RuntimeError, match="compacted"):
        update_alerts(lake)


def test_compaction_report_counts_reconcile(spark, odd_dir):
    raw_tables = read_raw_tables(odd_dir)
    cutoff_counts, final_counts = (
        {entry["table_name"]: entry["row_count"] for entry in expected_report(raw)}
        for raw in (split_at_cutoff(raw_tables, CUTOFF)[0], raw_tables)
    )
    report = queries.table_compaction_run(
        spark, odd_dir, ("2025-01-01", "2025-03-01")
    ).collect()
    assert sorted(row.table_name for row in report) == sorted(
        map(object_name, APPENDED_TABLES)
    )
    for row in report:
        assert row.rows_before == row.rows_after == cutoff_counts[row.table_name]
        assert row.files_before >= row.files_after == 1
        assert row.final_row_count == final_counts[row.table_name]


def test_erased_pii_remains_only_in_folders_listed_for_deletion(spark, lake, tmp_path):
    users = make_raw_rows(
        [user(1), user(2), user(3, phone="?")], "2024-12-31"
    ) + make_raw_rows([user(4)])
    records = [
        transaction(1),
        transaction(2, user_id="USR-000002", transaction_date="2024-12-31"),
    ]
    input_dir = append_rows(
        tmp_path / "in",
        raw_users=users,
        raw_transactions=make_raw_rows(records),
        raw_merchants=[],
    )
    report = collect_rows(ingest_raw_tables(input_dir, lake))
    SemanticLayer(lake).build(Silver.stored_in(lake))

    to_delete = [
        folder.path for folder in upkeep.erase_dormant_users(lake, "2025-01-01")
    ]
    assert all(Path(folder).exists() for folder in to_delete)
    assert_rows_equal(ingest_raw_tables(input_dir, lake), report)
    assert [
        folder.path for folder in upkeep.erase_dormant_users(lake, "2025-01-01")
    ] == to_delete
    files = Path(lake.root.path).rglob("part-*.parquet")
    retained_files = [
        file for file in files if not any(map(file.is_relative_to, to_delete))
    ]
    retained_text = str(
        [pq.ParquetFile(file).read().to_pylist() for file in retained_files]
    ).lower()
    assert [
        i
        for i in range(1, 5)
        if f"person{i}" in retained_text or f"doc{i}" in retained_text
    ] == [1, 4]


def test_erasure_masks_all_records_of_dormant_users_only(spark, odd_dir):
    def get_user_id(record: dict) -> str | None:
        return (record.get("user_id") or "").strip(" ") or None

    raw_users = read_table_rows(odd_dir, "raw_users")
    transactions = run_reference_sql("silver_transactions", odd_dir)
    recent_transactions = (
        row for row in transactions if row["transaction_date"] >= date(2025, 3, 1)
    )
    dormant_ids = {
        get_user_id(row) for row in raw_users if row["landed_at"] < CUTOFF
    } - set(map(get_user_id, recent_transactions))
    rejected_records = [
        json.loads(row["raw_record"])
        for row in run_reference_sql("quarantine_users", odd_dir)
    ]
    tables = {
        "bronze_users": raw_users,
        "quarantine_users": rejected_records,
        "quarantine_consolidated": rejected_records,
    }
    tables |= {
        name: run_reference_sql(name, odd_dir) for name in ("silver_users", "dim_user")
    }
    expected = [
        {
            "table_name": name,
            "user_id": get_user_id(record),
            "is_erased": get_user_id(record) in dormant_ids,
        }
        | {
            column: MASK if get_user_id(record) in dormant_ids else record.get(column)
            for column in PERSONAL_COLUMNS
        }
        for name, records in tables.items()
        for record in records
    ]
    assert {row["is_erased"] for row in expected} == {True, False}
    assert_rows_equal(
        queries.personal_data_retention_run(spark, odd_dir, "2025-03-01"), expected
    )

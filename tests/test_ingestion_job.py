"""The ingestion job produces the same tables regardless of batching or interrupted runs."""

from __future__ import annotations

from datetime import datetime
from unittest.mock import patch

import pytest

from tests.support import plain_readers
from tests.support.compare import assert_rows_equal, run_reference_sql, expected_report
from tests.support.faults import crash_at, settings
from tests.support.records import (
    append_rows,
    read_raw_tables,
    split_at_cutoff,
    read_table_rows,
)
from tillwatch.jobs.ingestion import ingest_files, ingest_raw_tables
from tillwatch.jobs.names import GOLD_TABLES
from tillwatch.plans import gold, monitoring
from tillwatch.queries.ingestion import (
    incremental_run_with_restart,
    landing_to_gold_run,
)
from tillwatch.sources.landing import LandingZone
from tillwatch.storage.file_streams import SLICE_BYTES_SETTING
from tillwatch.streaming import flow
from tillwatch.streaming.run_log import EVENT_LOG


def test_landing_to_gold_run_is_idempotent(spark, data_dir, lake):
    raw = plain_readers.parse_raw_tables(read_table_rows(data_dir, "landing_files"))
    for _ in range(2):
        assert_rows_equal(
            landing_to_gold_run(spark, data_dir, lake.root.path), expected_report(raw)
        )
    for name in GOLD_TABLES:
        stored_df = lake.snapshot(name).read()
        assert stored_df.filter(f"{gold.TIMESTAMP_COLUMN} IS NULL").isEmpty()
        assert_rows_equal(
            stored_df.drop(gold.TIMESTAMP_COLUMN),
            run_reference_sql(name.replace(".", "_"), **raw),
        )


def test_empty_landing_zone_produces_empty_tables(spark, lake, tmp_path):
    report = ingest_files(LandingZone(spark, tmp_path / "landing"), lake)
    assert_rows_equal(report, expected_report(plain_readers.parse_raw_tables([])))


def test_incremental_runs_report_cumulative_results(spark, data_dir):
    all_data = read_raw_tables(data_dir)
    early, _ = split_at_cutoff(all_data, datetime(2025, 1, 1))
    expected = [
        {"run_no": run_no} | row
        for run_no, report in enumerate(
            [expected_report(early), *[expected_report(all_data)] * 2], start=1
        )
        for row in report
    ]
    assert_rows_equal(incremental_run_with_restart(spark, data_dir), expected)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_recovers_from_crash_at_each_step_without_data_loss_or_duplicates(
    odd_dir, lake, tmp_path, after_publishing
):
    all_data = read_raw_tables(odd_dir)
    early, late = split_at_cutoff(all_data, datetime(2025, 1, 1))
    inbox = append_rows(tmp_path / "inbox", **early)
    ingest_raw_tables(inbox, lake)
    append_rows(tmp_path / "inbox", **late)
    crash_points = (
        "bronze/transactions/batch-00000001",
        "state/blocked_transactions/batch-00000001",
        "silver/transactions/batch-00000001",
        "flow_events/silver.transactions-00000001",
        "silver/quarantine/batch-00000001",
    )
    for folder in crash_points:
        with crash_at(folder, after_publishing=after_publishing):
            ingest_raw_tables(inbox, lake)

    report = expected_report(all_data)
    assert_rows_equal(ingest_raw_tables(inbox, lake), report)

    events_df = lake.appended(EVENT_LOG).read()
    runs = monitoring.build_run_history(events_df).orderBy("started_at").collect()
    assert [run.final_state for run in runs] == [
        "COMPLETED",
        *["FAILED"] * len(crash_points),
        "COMPLETED",
    ]
    assert not any(run.over_time_limit for run in runs)
    logged_counts_df = (
        monitoring.count_records_by_layer(events_df)
        .groupBy("layer")
        .sum("processed_records")
    )
    for layer in ("Bronze", "Silver"):
        stored_count = sum(
            row["row_count"] for row in report if row["layer"] == layer.lower()
        )
        assert dict(logged_counts_df.collect())[layer] == stored_count
    rule_totals_df = (
        monitoring.compute_expectation_trend(events_df)
        .selectExpr("substring_index(dataset_name, '.', -1) AS source_name", "*")
        .groupBy("source_name", "rule_name")
        .sum("passed_records", "failed_records")
        .toDF("source_name", "rule_name", "passed_records", "failed_records")
    )
    assert_rows_equal(rule_totals_df, run_reference_sql("expectation_metrics", odd_dir))


def test_backlog_split_into_micro_batches_produces_same_tables(
    spark, odd_dir, lake, tmp_path
):
    all_data = read_raw_tables(odd_dir)
    # Write the later rows to the older files so micro-batches are processed out of arrival order.
    for tables in reversed(split_at_cutoff(all_data, datetime(2025, 1, 1))):
        inbox = append_rows(tmp_path / "inbox", **tables)
    with settings(spark, {SLICE_BYTES_SETTING: 1}), patch.object(
        flow, "_MOST_SLICES", 3
    ):
        assert_rows_equal(ingest_raw_tables(inbox, lake), expected_report(all_data))
    assert len(lake.appended("bronze.transactions").batches()) == 2
    assert len(lake.appended("silver.transactions").batches()) == 3


def test_incremental_gold_refresh_reads_only_new_silver_batches(
    odd_dir, lake, tmp_path
):
    early, late = split_at_cutoff(read_raw_tables(odd_dir), datetime(2025, 1, 1))
    ingest_raw_tables(append_rows(tmp_path / "inbox", **early), lake)
    with patch.object(gold, "risk_kpis", wraps=gold.risk_kpis) as risk_kpis_spy:
        ingest_raw_tables(append_rows(tmp_path / "inbox", **late), lake)

    scanned_files = risk_kpis_spy.call_args.args[0].inputFiles()
    assert scanned_files and all("batch-00000001" in file for file in scanned_files)
    for name in GOLD_TABLES:
        stored_df = lake.snapshot(name).read().drop(gold.TIMESTAMP_COLUMN)
        assert_rows_equal(stored_df, run_reference_sql(name.replace(".", "_"), odd_dir))

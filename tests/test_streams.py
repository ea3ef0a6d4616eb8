"""Streams end at the same table however their input is cut into batches, and across crashes."""

from __future__ import annotations

from itertools import pairwise
from unittest.mock import patch

import pytest

from tests.support.compare import assert_rows_equal, run_reference_sql
from tests.support.faults import crash_at, settings
from tests.support.records import (
    append_rows,
    make_raw_rows,
    merchant,
    read_raw_tables,
    make_reversal,
    transaction,
    transaction_id,
)
from tillwatch.queries import streams
from tillwatch.storage.file_streams import SLICE_BYTES_SETTING
from tillwatch.streaming import flow


def _split_into_batches(rows: list[dict], count: int) -> list[list[dict]]:
    """The rows in arrival order, cut without regard for files or landing times."""
    ordered = sorted(
        rows, key=lambda row: (row["landed_at"], row["source_file"], row["record_no"])
    )
    cuts = [len(ordered) * no // count for no in range(count + 1)]
    return [ordered[start:end] for start, end in pairwise(cuts)]


@pytest.fixture
def feed_to(spark, lake, tmp_path):
    """Add rows to the raw tables, then let a query resume over them."""

    def run(query, transactions, **other_tables):
        inbox = append_rows(
            tmp_path / "inbox", raw_transactions=transactions, **other_tables
        )
        return query(spark, inbox, lake.root.path)

    return run


@pytest.mark.parametrize(
    ("query", "second_batch"),
    [
        (streams.stream_silver_transactions, "silver/transactions/batch-00000001"),
        (streams.stream_dedup_bounded_state, "state/recent_transactions/v00000001"),
        (streams.stream_anomaly_upsert, "gold/live_anomalies/v00000002"),
        (streams.stream_watchlist_alerts, "gold/watchlist_alerts/batch-00000001"),
        (streams.stream_reversal_pairs, "gold/reversal_pairs/batch-00000001"),
        (streams.stream_flow_events, "flow_events/silver.transactions-00000001"),
        (streams.transactions_latest_upsert, "silver/latest_transactions/v00000002"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batches_and_a_replay_do_not_change_the_result(
    odd_dir, feed_to, query, second_batch
):
    tables = read_raw_tables(odd_dir)
    first, second, *rest = _split_into_batches(tables.pop("raw_transactions"), 5)

    def check(result, seen):
        assert_rows_equal(
            result, run_reference_sql(query.__name__, raw_transactions=seen, **tables)
        )

    check(feed_to(query, first, **tables), first)
    with crash_at(second_batch, after_publishing=True):
        feed_to(query, second)
    seen = first + second
    for rows in [*rest, []]:
        seen = seen + rows
        check(feed_to(query, rows), seen)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_silver_transactions, "silver.transactions"),
        (streams.stream_dedup_bounded_state, "silver.recent_transactions"),
    ],
)
def test_a_backlog_is_committed_in_ordered_slices(
    spark, odd_dir, lake, feed_to, query, table
):
    *backlog, rest = _split_into_batches(
        read_raw_tables(odd_dir)["raw_transactions"], 4
    )
    with settings(spark, {SLICE_BYTES_SETTING: 1}), patch.object(
        flow, "_MOST_SLICES", 3
    ):
        with crash_at(
            f"{table.replace('.', '/')}/batch-00000001", after_publishing=False
        ):
            feed_to(query, sum(backlog, []))
    assert lake.appended(table).batches() == ["batch-00000000"]
    assert_rows_equal(feed_to(query, rest), run_reference_sql(query.__name__, odd_dir))
    assert len(lake.appended(table).batches()) == 4


def test_the_latest_state_does_not_depend_on_batch_order(odd_dir, feed_to):
    parts = _split_into_batches(read_raw_tables(odd_dir)["raw_transactions"], 3)
    for no in (2, 0, 1):
        result = feed_to(streams.transactions_latest_upsert, parts[no])
    assert_rows_equal(result, run_reference_sql("transactions_latest_upsert", odd_dir))


def test_an_anomaly_is_deleted_once_late_payments_dilute_it(feed_to):
    query = streams.stream_anomaly_upsert
    flagged = feed_to(
        query,
        make_raw_rows([make_reversal(1, of=0)]),
        raw_merchants=make_raw_rows([merchant(1)]),
    )
    assert flagged.select("anomaly_reason").collect() == [("high_reversal_rate",)]
    assert feed_to(
        query, make_raw_rows(map(transaction, (2, 3, 4)), "2026-01-01")
    ).isEmpty()
    again = feed_to(query, make_raw_rows([make_reversal(5, of=2)], "2027-01-01"))
    assert again.select("transaction_count", "reversal_rate").collect() == [(5, 0.4)]


def test_bounded_memory_is_renewed_by_repeats_and_forgets_quiet_ids(feed_to, lake):
    arrivals = {
        "2025-01-01 00:00:00": [transaction(1), transaction(2)],
        "2025-01-08 00:00:00": [transaction(1, amount="spoiled")],
        "2025-01-15 00:00:00": [transaction(1)],
        "2025-01-22 00:00:01": [transaction(1)],
    }
    for landed_at, records in arrivals.items():
        kept = feed_to(
            streams.stream_dedup_bounded_state, make_raw_rows(records, landed_at)
        )
    assert sorted(row.landed_at.day for row in kept.collect()) == [1, 1, 22]
    remembered = lake.snapshot("state.recent_transactions").read().collect()
    assert [row[0] for row in remembered] == [transaction_id(1)]


def test_a_reversal_waits_for_its_payment_for_exactly_thirty_days(feed_to):
    query = streams.stream_reversal_pairs
    waiting = make_raw_rows(
        [make_reversal(11, of=1), make_reversal(12, of=2)], "2025-01-01"
    )
    assert feed_to(query, waiting).isEmpty()
    feed_to(query, make_raw_rows([transaction(1)], "2025-01-31 00:00:00"))
    pairs = feed_to(
        query, make_raw_rows([transaction(2)], "2025-01-31 00:00:00.000001")
    )
    gaps = pairs.select("payment_id", "landing_gap_seconds").collect()
    assert gaps == [(transaction_id(1), -30 * 86400)]


def test_a_stream_refuses_to_resume_without_its_checkpoint(feed_to, lake):
    rows = feed_to(streams.stream_silver_transactions, make_raw_rows([transaction(1)]))
    lake.appended("gold.reversal_pairs").append(rows, batch_id=0)
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        feed_to(streams.stream_reversal_pairs, [])

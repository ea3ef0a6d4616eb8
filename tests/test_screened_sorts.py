"""Test that transactions not needed by a join or sort are filtered out before its shuffle."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.support.faults import settings
from tests.support.records import (
    create_bronze_df,
    make_raw_rows,
    merchant,
    make_reversal,
    create_silver_df,
    transaction,
    transaction_id,
    user,
)
from tests.support.worked import make_transactions
from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS
from tillwatch.operators.joins import SALT_BUCKETS
from tillwatch.plans import gold, later_arrivals, merchant_risk, reversals
from tillwatch.storage.scratch import materialize


@pytest.fixture(autouse=True)
def no_table_counts_as_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def _materialize_silver(spark, records):
    return materialize(create_silver_df(spark, TRANSACTIONS, records))


def _run_with_shuffle_metrics(report_df, *columns: str) -> tuple[list, float]:
    """Return the report's sorted rows for `columns` and the maximum row count of any shuffle."""
    report_df = report_df.select(*columns)
    rows = sorted(report_df.collect())
    with redirect_stdout(io.StringIO()) as output:
        report_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^,)]+)", output.getvalue()
    )
    return rows, max(map(float, shuffle_row_counts))


def test_chain_roots_do_not_shuffle_unrelated_transactions(spark):
    reversal_records = [
        make_reversal(901, of=1),
        make_reversal(902, of=901),
        make_reversal(903, of=999),
    ]
    roots_df = reversals.find_chain_roots(
        _materialize_silver(spark, [*make_transactions(1, 200), *reversal_records])
    )
    rows, max_shuffle_rows = _run_with_shuffle_metrics(
        roots_df, "transaction_id", "outcome", "root_id", "depth"
    )
    assert rows == [
        (transaction_id(901), "resolved", transaction_id(1), 1),
        (transaction_id(902), "resolved", transaction_id(1), 2),
        (transaction_id(903), "dangling", None, None),
    ]
    # With so few chains, the root counts as a hot key and is replicated to every salt bucket.
    assert max_shuffle_rows <= SALT_BUCKETS


def test_cohorts_count_unreversed_payments_without_shuffling_them(spark):
    reversal_records = [
        make_reversal(901, of=1),
        make_reversal(902, of=2, transaction_date="2025-01-05"),
    ]
    cohorts_df = reversals.build_reversal_cohorts(
        _materialize_silver(spark, [*make_transactions(1, 200), *reversal_records])
    )
    rows, max_shuffle_rows = _run_with_shuffle_metrics(
        cohorts_df, "payment_count", "reversed_within_1d", "reversed_within_7d"
    )
    assert rows == [(200, 0.005, 0.01)]
    assert max_shuffle_rows < 10


def test_anomaly_cases_shuffle_only_matching_transactions(spark):
    reversal = make_reversal(0, of=1, merchant_id="MCH-00002")
    transactions_df = _materialize_silver(
        spark, [reversal, *make_transactions(1, 2 * SALT_BUCKETS)]
    )
    kpis_df = gold.risk_kpis(
        transactions_df, create_silver_df(spark, MERCHANTS, [merchant(2)])
    )
    summary_df = gold.user_channel_summary(
        transactions_df, create_silver_df(spark, USERS, [user(1)])
    )
    cases_df = merchant_risk.build_anomaly_cases(
        transactions_df,
        materialize(gold.merchant_anomalies(kpis_df)),
        materialize(summary_df),
    )
    rows, max_shuffle_rows = _run_with_shuffle_metrics(
        cases_df, "transaction_id", "anomaly_reason", "segment"
    )
    assert rows == [(transaction_id(0), "high_reversal_rate", "estandar")]
    assert max_shuffle_rows <= SALT_BUCKETS


def test_pending_outcomes_shuffle_only_ids_with_a_pending_record(spark):
    records = [
        *make_transactions(1, 200),
        transaction(1, status="pendiente"),
        transaction(901, status=" Pendiente "),
        transaction(901, transaction_id=f" {transaction_id(901)} ", status="rechazado"),
        transaction(902, status="pendiente"),
        transaction(903, transaction_id=None, status="pendiente"),
    ]
    outcomes_df = later_arrivals.resolve_pending_outcomes(
        create_bronze_df(spark, TRANSACTIONS, make_raw_rows(records))
    )
    rows, max_shuffle_rows = _run_with_shuffle_metrics(
        outcomes_df, "transaction_id", "outcome"
    )
    assert rows == [
        (transaction_id(901), "rechazado"),
        (transaction_id(902), "pendiente"),
    ]
    assert max_shuffle_rows < 10

"""Flows that incrementally update the alert tables from silver transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.feeds import TRANSACTIONS
from tillwatch.functions.clock import day_interval, timestamp_literal, utc_now
from tillwatch.operators.frames import create_empty_df
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.plans import gold
from tillwatch.plans.merchant_risk import build_watchlist, build_watchlist_alerts
from tillwatch.plans.reversals import filter_by_type, pair_with_payments
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import AppendTable, KeyedTable, day_partition_expr
from tillwatch.streaming.flow import AppendFlow, drain
from tillwatch.streaming.silver import COMMIT_NO, SilverTable
from tillwatch.vocabulary import PAYMENT, REVERSAL

LIVE_ANOMALIES = "gold.live_anomalies"
WATCHLIST_ALERTS = "gold.watchlist_alerts"
REVERSAL_PAIRS = "gold.reversal_pairs"

_PAIRING_COLUMNS = (
    "transaction_id",
    "transaction_type",
    "reference_id",
    "merchant_id",
    "currency",
    "amount",
    "landed_at",
    COMMIT_NO,
)


def track_anomalies(
    lake: Lakehouse, transactions: SilverTable, merchants_df: DataFrame
) -> KeyedTable:
    """Insert, update and delete anomaly candidates as their KPIs change.

    A streaming aggregation maintains the running totals and emits those updated by each batch. It
    has no watermark, because late transactions must always count toward their transaction date.
    """
    table = lake.keyed(
        LIVE_ANOMALIES, gold.KPI_GRAIN, day_partition_expr("transaction_date")
    )
    totals_df = gold.aggregate_kpi_totals(transactions.stream())

    def flag_anomalies(updated_totals_df: DataFrame) -> DataFrame:
        flagged_df = gold.with_anomaly_flag(
            gold.score_kpis(updated_totals_df, merchants_df)
        )
        return flagged_df.withColumn(gold.TIMESTAMP_COLUMN, utc_now())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the aggregation state, even on a retry that skips the upsert.
        changes_df = materialize(flag_anomalies(batch_df))
        table.upsert(changes_df, version=batch_id + 1, keep=col("is_anomaly_candidate"))

    table.create(flag_anomalies(totals_df).schema)
    checkpoint = lake.checkpoint(LIVE_ANOMALIES)
    drain(
        totals_df,
        checkpoint,
        upsert_batch,
        resumes=table.was_changed(),
        output_mode="update",
    )
    return table


def raise_watchlist_alerts(
    lake: Lakehouse, transactions: SilverTable, merchants_df: DataFrame
) -> AppendTable:
    """Append an alert for each new approved transaction at a merchant on the watchlist.

    The watchlist is materialized first so that the broadcast decision uses its actual size.
    """
    watchlist_df = materialize(build_watchlist(merchants_df))
    stream = transactions.stream().select(*TRANSACTIONS.columns)
    schema = build_watchlist_alerts(
        create_empty_df(lake.spark, stream.schema), watchlist_df
    ).schema
    flow = AppendFlow.into(lake, WATCHLIST_ALERTS)
    return flow.run_through(
        stream, lambda batch_df: build_watchlist_alerts(batch_df, watchlist_df), schema
    )


def _select_pairing_candidates(transactions_df: DataFrame) -> DataFrame:
    """Select payments and reversals, with their own or referenced payment ID as ``subject``."""
    join_key_expr = (
        f"if(transaction_type = '{PAYMENT}', transaction_id, reference_id) AS subject"
    )
    candidates_df = transactions_df.filter(
        col("transaction_type").isin(PAYMENT, REVERSAL)
    )
    return candidates_df.selectExpr(*_PAIRING_COLUMNS, join_key_expr)


def pair_reversals(
    lake: Lakehouse, transactions: SilverTable, within_days: int = 30
) -> AppendTable:
    """Append each reversal-payment pair as soon as both records are accepted into silver.

    Each batch looks up its matches in the silver table, reading only rows within its ``landed_at``
    window and shuffling only those that may match its join keys. A stream-stream join would copy a
    month of payments into the state store, drop rows older than the watermark, and send all
    reversals of one payment to a single task.
    """
    payment_is_later = f"payment.{COMMIT_NO} > reversal.{COMMIT_NO}"

    def find_new_pairs(batch_df: DataFrame) -> DataFrame:
        min_landed_at, max_landed_at, max_commit = batch_df.selectExpr(
            "string(min(landed_at))", "string(max(landed_at))", f"max({COMMIT_NO})"
        ).first()
        max_gap = day_interval(within_days)
        in_window = col("landed_at").between(
            timestamp_literal(min_landed_at) - max_gap,
            timestamp_literal(max_landed_at) + max_gap,
        )
        candidates_df = _select_pairing_candidates(transactions.read()).filter(
            in_window
        )
        referenced_df = prefilter_by_keys(
            candidates_df, filter_by_type(batch_df, REVERSAL), ["subject"]
        )
        reversal_pairs_df = pair_with_payments(
            batch_df, referenced_df, within_days, f"NOT {payment_is_later}"
        )
        if not max_commit:
            return reversal_pairs_df
        earlier_df = candidates_df.filter(col(COMMIT_NO) < max_commit)
        pending_df = prefilter_by_keys(
            earlier_df, filter_by_type(batch_df, PAYMENT), ["subject"]
        )
        return reversal_pairs_df.union(
            pair_with_payments(pending_df, batch_df, within_days, payment_is_later)
        )

    stream = _select_pairing_candidates(transactions.stream())
    empty_df = create_empty_df(lake.spark, stream.schema)
    schema = pair_with_payments(empty_df, empty_df, within_days).schema
    return AppendFlow.into(lake, REVERSAL_PAIRS).run_through(
        stream, find_new_pairs, schema
    )

"""Reconcile reversals with their original transactions.

Silver requires a reversal to have a reference ID but does not enforce referential integrity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    expr,
    isnull,
    struct,
    trunc,
    when,
)

from tillwatch.functions.arithmetic import rate
from tillwatch.functions.clock import day_interval, seconds_between
from tillwatch.operators.graph import resolve_chains
from tillwatch.operators.joins import prefilter_by_keys, salted_join, split_by_keys
from tillwatch.vocabulary import APPROVED, PAYMENT, REVERSAL

# Outcomes of comparing a reversal to its original. The first match is used; the default is 'full'.
_OUTCOME_CONDITIONS = {
    "not_found": "original IS NULL",
    "reverses_reversal": f"original.transaction_type = '{REVERSAL}'",
    "party_mismatch": "original.user_id <> user_id OR original.merchant_id <> merchant_id",
    "currency_mismatch": "original.currency <> currency",
    "original_not_approved": f"original.status <> '{APPROVED}'",
    "before_original": "transaction_date < original.transaction_date",
    "excess": "amount > original.amount",
    "partial": "amount < original.amount",
}
_COMPARED_COLUMNS = (
    "user_id",
    "merchant_id",
    "transaction_type",
    "amount",
    "currency",
    "transaction_date",
    "status",
)


def filter_by_type(transactions: DataFrame, transaction_type: str) -> DataFrame:
    """Return the transactions of the given type."""
    return transactions.filter(col("transaction_type") == transaction_type)


def match_reversals(transactions: DataFrame) -> DataFrame:
    """Check every reversal against the transaction it references.

    ``reference_id`` can be heavily skewed, for example by a placeholder value, so reversals are
    counted with an aggregation rather than a window, and the join is salted.
    """
    reversals = filter_by_type(transactions, REVERSAL)
    originals = transactions.select(
        col("transaction_id").alias("reference_id"),
        struct(*_COMPARED_COLUMNS).alias("original"),
    )
    references = (
        reversals.groupBy("reference_id")
        .agg(F.count("*").alias("reversals_of_reference"))
        .join(originals, "reference_id", "left")
    )
    matched = salted_join(
        reversals, references, ["reference_id"], "left", spread_by="transaction_id"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _OUTCOME_CONDITIONS.items()
    )
    return matched.selectExpr(
        "transaction_id",
        "reference_id",
        "amount",
        "original.amount AS original_amount",
        "datediff(transaction_date, original.transaction_date) AS days_after",
        "reversals_of_reference",
        f"CASE {when_clauses} ELSE 'full' END AS outcome",
    )


def _filter_approved(transactions: DataFrame, transaction_type: str) -> DataFrame:
    return filter_by_type(transactions, transaction_type).filter(
        col("status") == APPROVED
    )


def _join_payments_to_refunds(transactions: DataFrame) -> DataFrame:
    """Left-join approved payments to the totals of their approved reversals in the same currency.

    Reversals are pre-aggregated, so both sides of the join have one row per key. Unreferenced
    payments bypass the join and its sort. The transactions are scanned several times.
    """
    join_keys = ["transaction_id", "currency"]
    reversals = _filter_approved(transactions, REVERSAL).withColumn(
        "transaction_id", col("reference_id")
    )
    refunds = reversals.groupBy(*join_keys).agg(
        F.count("*").alias("reversal_count"),
        F.sum("amount").cast("decimal(29,2)").alias("reversed_amount"),
        collect_set("transaction_date").alias("reversal_dates"),
    )
    candidates, unmatched = split_by_keys(
        _filter_approved(transactions, PAYMENT), reversals, join_keys
    )
    return candidates.join(refunds, join_keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def find_over_reversed_payments(transactions: DataFrame) -> DataFrame:
    """Find payments whose total reversed amount exceeds the amount paid."""
    return (
        _join_payments_to_refunds(transactions)
        .filter("reversed_amount > amount")
        .selectExpr(
            "transaction_id",
            "merchant_id",
            "user_id",
            "currency",
            "amount",
            "reversal_count",
            "reversed_amount",
            "CAST(reversed_amount - amount AS decimal(29,2)) AS excess_amount",
        )
    )


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find distinct approved payments with the same user, merchant, date, currency and amount.

    ``unrefunded_amount`` is the amount paid in excess of one charge that has not been refunded.
    """
    overcharge_sql = "(count(*) - 1) * amount - coalesce(sum(reversed_amount), 0)"
    return (
        _join_payments_to_refunds(transactions)
        .groupBy("transaction_date", "merchant_id", "user_id", "currency", "amount")
        .agg(
            F.count("*").alias("charge_count"),
            F.min("transaction_id").alias("least_transaction_id"),
            expr(f"greatest({overcharge_sql}, 0)")
            .cast("decimal(29,2)")
            .alias("unrefunded_amount"),
        )
        .filter("charge_count > 1")
    )


def build_reversal_cohorts(
    transactions: DataFrame, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the share of approved payments reversed within each horizon, by week and channel.

    Horizons are in days. Unlike the daily reversal rate, which uses the reversal's own date, this
    attributes each reversal to its payment's cohort and ignores reversals dated before the payment.
    ``final_through_days`` is the longest horizon, if any, that had elapsed for the whole week when
    the latest payment landed. Rates for longer horizons can still increase.
    """
    payment_date = col("transaction_date")
    delay_days = datediff(
        array_min(F.filter("reversal_dates", lambda day: day >= payment_date)),
        payment_date,
    )
    reversed_counts = {
        f"reversed_within_{horizon}d": count_if(col("delay") <= horizon)
        for horizon in horizons
    }
    reversed_counts["reversed_so_far"] = F.count("delay")
    latest_landed_at = F.max("landed_at").over(Window.partitionBy())
    elapsed_days = datediff(latest_landed_at, date_add("week_start", 6))
    elapsed_horizons = [
        when(elapsed_days > horizon, horizon) for horizon in sorted(horizons)[::-1]
    ]
    return (
        _join_payments_to_refunds(transactions)
        .withColumns({"delay": delay_days, "week_start": trunc(payment_date, "week")})
        .groupBy("week_start", "channel")
        .agg(
            F.count("*").alias("payment_count"),
            *[count.alias(name) for name, count in reversed_counts.items()],
            F.max("landed_at").alias("landed_at"),
        )
        .withColumn("final_through_days", coalesce(*elapsed_horizons))
        .withColumns({name: rate(name, "payment_count") for name in reversed_counts})
        .drop("landed_at")
    )


def find_chain_roots(transactions: DataFrame) -> DataFrame:
    """Trace each reversal through its chain of references to the root payment or withdrawal.

    The outcome is 'resolved', 'dangling' (a referenced transaction is missing from silver) or
    'loop'. Roots are prefiltered so that only candidates are shuffled and sorted for the join.
    """
    edges = filter_by_type(transactions, REVERSAL).selectExpr(
        "transaction_id AS node", "reference_id AS next"
    )
    roots = transactions.filter(col("transaction_type") != REVERSAL).selectExpr(
        "transaction_id AS end", "transaction_id AS root_id", "amount AS root_amount"
    )
    outcome = (
        when(isnull("end"), "loop")
        .when(isnull("root_id"), "dangling")
        .otherwise("resolved")
    )
    chains = resolve_chains(edges)
    candidate_roots = prefilter_by_keys(roots, chains, ["end"])
    return salted_join(
        chains, candidate_roots, ["end"], "left", spread_by="node"
    ).select(
        col("node").alias("transaction_id"),
        outcome.alias("outcome"),
        "root_id",
        "root_amount",
        expr("if(root_id IS NULL, NULL, int(depth)) AS depth"),
    )


def pair_with_payments(
    reversal_source: DataFrame,
    payment_source: DataFrame,
    within_days: int,
    condition: str = "true",
) -> DataFrame:
    """Join reversals to their payments where the two landed at most ``within_days`` days apart.

    ``condition`` is an additional SQL predicate on the ``reversal`` and ``payment`` structs.
    """
    reversals = filter_by_type(reversal_source, REVERSAL).selectExpr(
        "transaction_id AS reversal_id",
        "reference_id AS payment_id",
        "struct(*) AS reversal",
    )
    payments = filter_by_type(payment_source, PAYMENT).selectExpr(
        "transaction_id AS payment_id", "struct(*) AS payment"
    )
    payment_landed_at = col("payment.landed_at")
    reversal_landed_at = col("reversal.landed_at")
    return (
        salted_join(
            reversals, payments, ["payment_id"], "inner", spread_by="reversal_id"
        )
        .filter(
            expr(condition)
            & (
                F.abs(reversal_landed_at - payment_landed_at)
                <= day_interval(within_days)
            )
        )
        .select(
            "reversal_id",
            "payment_id",
            "payment.merchant_id",
            "payment.currency",
            col("reversal.amount").alias("reversal_amount"),
            col("payment.amount").alias("payment_amount"),
            seconds_between(payment_landed_at, reversal_landed_at).alias(
                "landing_gap_seconds"
            ),
        )
    )

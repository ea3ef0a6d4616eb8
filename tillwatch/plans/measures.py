"""Measures and risk scores shared by the gold layer and the star schema.

Counts and the total amount are additive. Individual transactions, stored fact rows and daily
KPI rows all contain them, so any of these can be rolled up further or merged with new rows. Means,
rates and scores are derived from the additive measures after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillwatch import vocabulary as words
from tillwatch.functions.arithmetic import (
    BASIS_POINTS,
    divide_half_up,
    from_basis_points,
    mean_amount,
    rate,
    to_basis_points,
)

_COUNT_CONDITIONS = {
    "transaction_count": "true",
    "payment_count": f"transaction_type = '{words.PAYMENT}'",
    "reversal_count": f"transaction_type = '{words.REVERSAL}'",
    "withdrawal_count": f"transaction_type = '{words.WITHDRAWAL}'",
    "approved_count": f"status = '{words.APPROVED}'",
    "rejected_count": f"status = '{words.REJECTED}'",
    "pending_count": f"status = '{words.PENDING}'",
}
COUNTS = tuple(_COUNT_CONDITIONS)
COUNTS_EXCEPT_PENDING = COUNTS[:-1]
ADDITIVE = (*COUNTS, "total_amount")
DERIVED = ("avg_amount", "reversal_rate", "rejected_rate")

# Minimum mean amounts, regardless of currency, for amount risk factors of 0.5 and 1.
NOTABLE_AMOUNT, LARGE_AMOUNT = 500, 1000
# Minimum scores, in basis points, for the medium and high risk levels.
MEDIUM_RISK_POINTS, HIGH_RISK_POINTS = 4000, 7000


def as_measures(transactions: DataFrame) -> DataFrame:
    """Add row-level additive measure columns to silver transactions."""
    count_exprs = [
        f"bigint({condition}) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    ]
    return transactions.selectExpr("*", *count_exprs, "amount AS total_amount")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def roll_up(
    measures: DataFrame, grain: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum the additive measures at the given grain. Map-side aggregation handles hot keys."""
    return measures.groupBy(*grain).agg(*sum_columns(*ADDITIVE), *extra_aggs)


def with_derived(totals: DataFrame) -> DataFrame:
    """Add the mean amount, reversal rate and rejection rate to aggregated measures."""
    avg_amount = mean_amount("total_amount", "transaction_count")
    return totals.withColumns(
        {
            "total_amount": col("total_amount").cast("decimal(29,2)"),
            "avg_amount": avg_amount.cast("decimal(19,2)"),
            "reversal_rate": rate("reversal_count", "transaction_count"),
            "rejected_rate": rate("rejected_count", "transaction_count"),
        }
    )


def amount_risk_factor(avg_amount: Column) -> Column:
    """Return 1 if the mean reaches ``LARGE_AMOUNT``, 0.5 if it reaches ``NOTABLE_AMOUNT``, else 0."""
    return (
        when(avg_amount >= LARGE_AMOUNT, 1.0)
        .when(avg_amount >= NOTABLE_AMOUNT, 0.5)
        .otherwise(0.0)
    )


def risk_score(
    reversals: Column, rejections: Column, out_of: Column, factor: Column
) -> Column:
    """Return 0.5 * reversal rate + 0.3 * rejection rate + 0.2 * amount risk factor."""
    weighted_sum = (reversals * 5 + rejections * 3) * BASIS_POINTS + to_basis_points(
        factor
    ) * out_of * 2
    return from_basis_points(divide_half_up(weighted_sum, out_of * 10))


def user_risk_score(reversal_rate: str, rejected_rate: str) -> Column:
    """Return 0.6 * reversal rate + 0.4 * rejection rate."""
    weighted_sum = (
        to_basis_points(reversal_rate) * 6 + to_basis_points(rejected_rate) * 4
    )
    return from_basis_points(divide_half_up(weighted_sum, lit(10)))


def risk_level(score_bps: Column) -> Column:
    """Map a score in basis points to a risk level."""
    return (
        when(score_bps >= HIGH_RISK_POINTS, words.HIGH)
        .when(score_bps >= MEDIUM_RISK_POINTS, words.MEDIUM)
        .otherwise(words.LOW)
    )

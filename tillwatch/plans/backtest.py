"""Backtest how well reversal-rate alert settings predict a high-reversal week for a merchant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, least, lit, unix_date

from tillwatch.functions.arithmetic import rate, ratio_in_basis_points
from tillwatch.plans.gold import aggregate_kpi_totals

_CONFUSION_MATRIX_CONDITIONS = {
    "true_positives": "is_flagged AND is_bad",
    "false_positives": "is_flagged AND NOT is_bad",
    "false_negatives": "NOT is_flagged AND is_bad",
    "true_negatives": "NOT is_flagged AND NOT is_bad",
}


def backtest_thresholds(
    transactions: DataFrame,
    threshold_percents: Sequence[int] = tuple(range(10, 101, 10)),
    min_transactions: Sequence[int] = (1, 2, 5, 10, 20),
    label_threshold_percent: int = 30,
    horizon_days: int = 7,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each threshold and minimum volume.

    A KPI row is labelled ``is_bad`` if at least ``label_threshold_percent`` of its merchant's
    transactions in the next ``horizon_days`` are reversals. Rows with no transactions in that
    window are excluded. Rows are first binned by whole percent and volume, so only a few thousand
    bins are evaluated against the parameter grid.
    """
    merchant_window = Window.partitionBy("merchant_id").orderBy(
        unix_date("transaction_date")
    )
    future_transactions, future_reversals = (
        F.sum(column).over(merchant_window.rangeBetween(1, horizon_days))
        for column in ("transaction_count", "reversal_count")
    )
    bin_counts = (
        aggregate_kpi_totals(transactions)
        .select(
            floor(
                ratio_in_basis_points("reversal_count", "transaction_count") / 100
            ).alias("percent"),
            least("transaction_count", lit(max(min_transactions))).alias("volume"),
            (
                future_reversals * 100 >= future_transactions * label_threshold_percent
            ).alias("is_bad"),
        )
        .filter("is_bad IS NOT NULL")
        .groupBy("percent", "volume", "is_bad")
        .count()
    )
    # A zero-count placeholder gives every setting an output row even without transactions.
    placeholder_row = transactions.sparkSession.sql("VALUES (0, 0, false, 0)")
    true_positives = col("true_positives")
    return (
        bin_counts.union(placeholder_row)
        .withColumn("threshold_percent", explode(lit(list(threshold_percents))))
        .withColumn("min_transactions", explode(lit(list(min_transactions))))
        .selectExpr(
            "*",
            "percent >= threshold_percent AND volume >= min_transactions AS is_flagged",
        )
        .groupBy("threshold_percent", "min_transactions")
        .agg(
            *[
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in _CONFUSION_MATRIX_CONDITIONS.items()
            ]
        )
        .withColumn(
            "alert_precision",
            rate(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "alert_recall",
            rate(true_positives, true_positives + col("false_negatives")),
        )
    )

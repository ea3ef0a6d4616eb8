"""Merchant risk reports for analysts.

Window functions here run over daily aggregates, never over individual transactions, so window
size is bounded by the number of days regardless of a merchant's transaction volume.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, unix_date, when

from tillwatch import vocabulary as words
from tillwatch.functions.arithmetic import rate
from tillwatch.operators.joins import prefilter_by_keys, salted_join
from tillwatch.plans.gold import HIGH_REVERSAL_RATE, KPI_GRAIN
from tillwatch.plans.measures import as_measures, sum_columns


def compare_declared_to_calculated_risk(
    kpis: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Count the days each merchant's highest calculated risk level exceeded its declared level."""
    calculated_level = col("calculated_risk_level")
    day_counts = (
        kpis.groupBy("merchant_id", "transaction_date")
        .agg(
            bool_or(calculated_level == words.MEDIUM).alias("any_medium"),
            bool_or(calculated_level == words.HIGH).alias("any_high"),
        )
        .groupBy("merchant_id")
        .agg(
            count("*").alias("active_days"),
            expr("count_if(any_medium AND NOT any_high) AS medium_days"),
            expr("count_if(any_high) AS high_days"),
        )
    )
    declared_level = col("declared_level")
    days_above_declared = (
        when(declared_level == words.LOW, expr("medium_days + high_days"))
        .when(declared_level == words.MEDIUM, col("high_days"))
        .when(declared_level == words.HIGH, 0)
    )
    return (
        merchants.selectExpr("merchant_id", "risk_level AS declared_level")
        .join(day_counts, "merchant_id", "left")
        .fillna(0, ["active_days", "medium_days", "high_days"])
        .withColumn("days_above_declared", days_above_declared)
        .withColumn("share_above_declared", rate("days_above_declared", "active_days"))
    )


def rank_riskiest_merchants(
    risk_by_channel: DataFrame, top_n: int = 10, min_transactions: int = 20
) -> DataFrame:
    """Return the ``top_n`` merchants by mean risk score for each country and channel."""
    rank_window = Window.partitionBy("country", "channel").orderBy(
        desc("avg_risk_score"), desc("transaction_count"), "merchant_id"
    )
    return (
        risk_by_channel.filter(col("transaction_count") >= min_transactions)
        .select(
            "country",
            "channel",
            F.row_number().over(rank_window).alias("risk_rank"),
            "merchant_id",
            "merchant_name",
            "transaction_count",
            "reversal_rate",
            "avg_risk_score",
        )
        .filter(col("risk_rank") <= top_n)
    )


def build_anomaly_cases(
    transactions: DataFrame, anomalies: DataFrame, user_summary: DataFrame
) -> DataFrame:
    """Return each anomaly's transactions, enriched with user risk attributes.

    Transactions are prefiltered so that only candidate matches are shuffled and sorted for the join.
    """
    skew_join = partial(salted_join, spread_by="transaction_id", hot_in=transactions)
    user_keys = ("user_id", "channel")
    user_columns = ("segment", "user_risk_score", "calculated_user_risk_level")
    flags = anomalies.select(*KPI_GRAIN, "anomaly_reason", "risk_score")
    flagged = skew_join(
        prefilter_by_keys(transactions, flags, KPI_GRAIN), flags, KPI_GRAIN, "inner"
    )
    return skew_join(
        flagged, user_summary.select(*user_keys, *user_columns), user_keys, "left"
    ).select(
        "transaction_id",
        *KPI_GRAIN,
        "user_id",
        "transaction_type",
        "status",
        "amount",
        "anomaly_reason",
        "risk_score",
        *user_columns,
    )


def find_anomaly_streaks(anomalies: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days on which a merchant was flagged."""
    row_number = F.row_number().over(
        Window.partitionBy("merchant_id").orderBy("transaction_date")
    )
    return (
        anomalies.groupBy("merchant_id", "transaction_date")
        .agg(
            count("*").alias("anomaly_rows"),
            *sum_columns("transaction_count"),
            F.max("risk_score").alias("risk_score"),
        )
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("episode", unix_date("transaction_date") - row_number)
        .groupBy("merchant_id", "episode")
        .agg(
            F.min("transaction_date").alias("start_date"),
            F.max("transaction_date").alias("end_date"),
            count("*").cast("int").alias("streak_days"),
            *sum_columns("anomaly_rows", "transaction_count"),
            F.max("risk_score").alias("max_risk_score"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("episode")
    )


def compute_rolling_reversal_rate(transactions: DataFrame) -> DataFrame:
    """Compute each merchant's reversal rate over the seven days ending on each active day."""
    rolling_window = (
        Window.partitionBy("merchant_id")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-6, Window.currentRow)
    )
    return (
        as_measures(transactions)
        .groupBy("merchant_id", "transaction_date")
        .agg(*sum_columns("transaction_count", "reversal_count"))
        .select(
            "merchant_id",
            "transaction_date",
            "transaction_count",
            F.sum("transaction_count").over(rolling_window).alias("transactions_7d"),
            F.sum("reversal_count").over(rolling_window).alias("reversals_7d"),
        )
        .withColumn("reversal_rate_7d", rate("reversals_7d", "transactions_7d"))
        .withColumn("is_high", col("reversal_rate_7d") >= HIGH_REVERSAL_RATE)
    )


def compute_net_amounts(transactions: DataFrame) -> DataFrame:
    """Compute daily and cumulative approved payments net of reversals, per merchant and currency."""

    def sum_amount(transaction_type: str) -> Column:
        total = expr(f"sum(if(transaction_type = '{transaction_type}', amount, 0))")
        return total.cast("decimal(29,2)")

    cumulative_window = Window.partitionBy("merchant_id", "currency").orderBy(
        "transaction_date"
    )
    return (
        transactions.filter(col("status") == words.APPROVED)
        .groupBy("merchant_id", "currency", "transaction_date")
        .agg(
            sum_amount(words.PAYMENT).alias("paid_amount"),
            sum_amount(words.REVERSAL).alias("reversed_amount"),
            sum_amount(words.WITHDRAWAL).alias("withdrawn_amount"),
        )
        .withColumn(
            "net_amount", expr("paid_amount - reversed_amount").cast("decimal(29,2)")
        )
        .withColumn("running_net_amount", F.sum("net_amount").over(cumulative_window))
    )


def watchlist_reason() -> Column:
    """Derive ``alert_reason`` from a merchant's status and risk level, or null if none applies."""
    return (
        when(col("status") == words.SUSPENDED, "merchant_suspended")
        .when(col("status") == words.INACTIVE, "merchant_inactive")
        .when(col("risk_level") == words.HIGH, "merchant_high_risk")
        .alias("alert_reason")
    )


def build_watchlist(merchants: DataFrame) -> DataFrame:
    """Return the merchants whose approved transactions trigger an alert, with the reason."""
    with_reason = merchants.select("merchant_id", "merchant_name", watchlist_reason())
    return with_reason.filter("alert_reason IS NOT NULL")


def build_watchlist_alerts(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one alert per approved transaction at a merchant on the watchlist."""
    approved = transactions.filter(col("status") == words.APPROVED)
    alerts = salted_join(
        approved, watchlist, ["merchant_id"], "inner", spread_by="transaction_id"
    )
    return alerts.select(
        "transaction_id",
        "transaction_date",
        "user_id",
        "merchant_id",
        "merchant_name",
        "amount",
        "currency",
        "alert_reason",
    )

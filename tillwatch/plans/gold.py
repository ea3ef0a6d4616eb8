"""Gold layer: the four risk tables built from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwatch.feeds import MERCHANTS, USERS
from tillwatch.functions.arithmetic import BASIS_POINTS, to_basis_points
from tillwatch.operators.frames import union_all
from tillwatch.plans import measures
from tillwatch.plans.silver import with_attributes

TIMESTAMP_COLUMN = "gold_processing_timestamp"
KPI_GRAIN = ("transaction_date", "merchant_id", "channel", "currency")
DAILY_GRAIN = ("transaction_date", "country", "category", "channel", "currency")
USER_GRAIN = ("user_id", "channel")
MERCHANT_ATTRIBUTES = ("merchant_name", "category", "country")

# Inclusive rate thresholds for flagging a merchant's daily activity for review.
HIGH_REVERSAL_RATE = 0.3
HIGH_REJECTED_RATE = 0.2

_DATE_RANGE = ("first_transaction_date", "last_transaction_date")


def _combine_measures(
    transactions: DataFrame, earlier: DataFrame | None, *columns: str
) -> DataFrame:
    """Union per-transaction measures with any ``earlier`` totals so they can be summed together."""
    new_measures = measures.as_measures(transactions).withColumns(
        dict.fromkeys(_DATE_RANGE, col("transaction_date"))
    )
    dfs = [new_measures] if earlier is None else [new_measures, earlier]
    return union_all(df.select(*columns) for df in dfs)


def aggregate_kpi_totals(
    transactions: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Aggregate the additive measures to the KPI grain, for batch or streaming input."""
    activity = _combine_measures(transactions, earlier, *KPI_GRAIN, *measures.ADDITIVE)
    return measures.roll_up(activity, KPI_GRAIN)


def with_risk(kpis: DataFrame, mean_amount_column: str = "avg_amount") -> DataFrame:
    """Add the amount factor, risk score and risk level to rows with reversal and rejection rates."""
    score = measures.risk_score(
        reversals=to_basis_points("reversal_rate"),
        rejections=to_basis_points("rejected_rate"),
        out_of=lit(BASIS_POINTS),
        factor=col("amount_risk_factor"),
    )
    return (
        kpis.withColumn(
            "amount_risk_factor", measures.amount_risk_factor(col(mean_amount_column))
        )
        .withColumn("risk_score", score)
        .withColumn(
            "calculated_risk_level", measures.risk_level(to_basis_points("risk_score"))
        )
    )


def score_kpis(totals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Enrich KPI totals with merchant attributes, rates, risk score and risk level."""
    kpis = with_attributes(
        measures.with_derived(totals), merchants, MERCHANTS, *MERCHANT_ATTRIBUTES
    )
    dimensions = (
        "transaction_date",
        "merchant_id",
        *MERCHANT_ATTRIBUTES,
        "channel",
        "currency",
    )
    return with_risk(kpis.select(*dimensions, *measures.ADDITIVE, *measures.DERIVED))


def risk_kpis(
    transactions: DataFrame, merchants: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Compute risk KPIs per day, merchant, channel and currency.

    For an incremental update, pass the previous KPIs as ``earlier`` and only the new transactions.
    Merchants are joined after aggregation, when even the busiest has at most 18 rows per day.
    """
    return score_kpis(aggregate_kpi_totals(transactions, earlier), merchants)


def daily_reversal_rate(activity: DataFrame) -> DataFrame:
    """Compute daily reversal and rejection rates by merchant country, category, channel and currency.

    ``activity`` must contain the additive measures and those attributes, at any finer grain.
    Passing the KPI table avoids another scan of silver.
    """
    return measures.with_derived(measures.roll_up(activity, DAILY_GRAIN)).select(
        *DAILY_GRAIN,
        "transaction_count",
        "reversal_count",
        "rejected_count",
        "total_amount",
        *measures.DERIVED,
    )


def anomaly_reason(mean_amount_column: str = "avg_amount") -> Column:
    """Return the name of the first anomaly rule that a KPI row matches, or null."""
    is_high_amount_and_rejected_rate = (
        col(mean_amount_column) >= measures.LARGE_AMOUNT
    ) & (col("rejected_rate") >= HIGH_REJECTED_RATE)
    return (
        when(col("reversal_rate") >= HIGH_REVERSAL_RATE, "high_reversal_rate")
        .when(
            to_basis_points("risk_score") >= measures.HIGH_RISK_POINTS,
            "high_risk_score",
        )
        .when(is_high_amount_and_rejected_rate, "high_amount_and_rejected_rate")
    )


def with_anomaly_flag(kpis: DataFrame) -> DataFrame:
    """Return all KPI rows, flagged or not, in the anomaly table's schema."""
    reason = anomaly_reason()
    return kpis.drop("amount_risk_factor").withColumns(
        {"is_anomaly_candidate": reason.isNotNull(), "anomaly_reason": reason}
    )


def merchant_anomalies(kpis: DataFrame) -> DataFrame:
    """Return anomalous KPI rows with the first matching reason. No minimum volume applies."""
    return with_anomaly_flag(kpis).filter("is_anomaly_candidate")


def user_channel_summary(
    transactions: DataFrame, users: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Summarize activity, risk score and level per user and channel, over all dates and currencies.

    For an incremental update, pass the previous summary as ``earlier`` and only new transactions.
    """
    grain = USER_GRAIN
    additive_columns = (*measures.COUNTS_EXCEPT_PENDING, "total_amount")
    totals = (
        _combine_measures(
            transactions, earlier, *grain, *additive_columns, *_DATE_RANGE
        )
        .groupBy(*grain)
        .agg(
            *measures.sum_columns(*additive_columns),
            F.min("first_transaction_date").alias("first_transaction_date"),
            F.max("last_transaction_date").alias("last_transaction_date"),
        )
    )
    return (
        with_attributes(
            measures.with_derived(totals), users, USERS, "country", "segment"
        )
        .withColumn(
            "user_risk_score",
            measures.user_risk_score("reversal_rate", "rejected_rate"),
        )
        .select(
            "user_id",
            "country",
            "segment",
            "channel",
            *measures.COUNTS_EXCEPT_PENDING,
            "total_amount",
            "avg_amount",
            "first_transaction_date",
            "last_transaction_date",
            "reversal_rate",
            "rejected_rate",
            "user_risk_score",
            measures.risk_level(to_basis_points("user_risk_score")).alias(
                "calculated_user_risk_level"
            ),
        )
    )

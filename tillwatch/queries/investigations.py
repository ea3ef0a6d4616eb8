"""Reports for risk analysts about merchants, users and reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS
from tillwatch.plans import (
    backtest,
    estimates,
    gold,
    later_arrivals,
    merchant_risk,
    reversals,
    star,
    user_risk,
)
from tillwatch.queries.inputs import load_layers
from tillwatch.storage.scratch import materialize


def declared_vs_calculated_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's declared and calculated daily risk levels, for re-rating."""
    layers = load_layers(spark, data_dir)
    return merchant_risk.compare_declared_to_calculated_risk(
        layers.kpis(), layers.merchants()
    )


def top_risky_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten riskiest merchants per country and channel, subject to a minimum volume."""
    layers = load_layers(spark, data_dir)
    fact = star.fact_transactions(layers.transactions())
    return merchant_risk.rank_riskiest_merchants(
        star.aggregate_risk_by_merchant_channel(fact, layers.merchants())
    )


def anomaly_case_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions for each anomaly candidate, enriched with user risk."""
    layers = load_layers(spark, data_dir)
    transactions = layers.reusable(TRANSACTIONS)
    kpis = gold.risk_kpis(transactions, layers.merchants())
    anomalies, user_summary = run_concurrently(
        spark,
        [
            lambda: materialize(gold.merchant_anomalies(kpis)),
            lambda: materialize(
                gold.user_channel_summary(transactions, layers.users())
            ),
        ],
    )
    return merchant_risk.build_anomaly_cases(transactions, anomalies, user_summary)


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive flagged days, to identify persistent anomalies."""
    return merchant_risk.find_anomaly_streaks(
        gold.merchant_anomalies(load_layers(spark, data_dir).kpis())
    )


def merchant_rolling_reversal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's rolling seven-day reversal rate, which smooths daily noise."""
    return merchant_risk.compute_rolling_reversal_rate(
        load_layers(spark, data_dir).transactions()
    )


def merchant_net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative approved payments net of reversals per merchant and currency."""
    return merchant_risk.compute_net_amounts(
        load_layers(spark, data_dir).transactions()
    )


def approx_merchant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's monthly and all-time distinct user counts."""
    return estimates.estimate_merchant_users(
        load_layers(spark, data_dir).transactions()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment quantiles per currency and category, to calibrate amount thresholds."""
    layers = load_layers(spark, data_dir)
    return estimates.estimate_amount_quantiles(
        layers.transactions(), layers.merchants()
    )


def user_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in a user's daily transactions, a sign of card testing or account takeover."""
    return user_risk.build_velocity_alerts(load_layers(spark, data_dir).transactions())


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by ID document, e-mail or phone, with each group's reversal rate."""
    layers = load_layers(spark, data_dir)
    return user_risk.find_linked_accounts(layers.users(), layers.transactions())


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reversal against the transaction it references."""
    return reversals.match_reversals(
        load_layers(spark, data_dir).reusable(TRANSACTIONS)
    )


def reversal_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reversal back to the payment or withdrawal at the root of its chain."""
    return reversals.find_chain_roots(
        load_layers(spark, data_dir).reusable(TRANSACTIONS)
    )


def over_reversed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose total reversals exceed the amount paid, even if each reversal is valid."""
    return reversals.find_over_reversed_payments(
        load_layers(spark, data_dir).reusable(TRANSACTIONS)
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges (same user, merchant, amount and day) and the refund owed."""
    return reversals.find_duplicate_charges(
        load_layers(spark, data_dir).reusable(TRANSACTIONS)
    )


def reversal_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly payment cohort's reversal rate within a day, a week and a month."""
    return reversals.build_reversal_cohorts(
        load_layers(spark, data_dir).reusable(TRANSACTIONS)
    )


def pending_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and time to resolution of transactions still pending in silver."""
    return later_arrivals.resolve_pending_outcomes(
        load_layers(spark, data_dir).bronze(TRANSACTIONS)
    )


def merchant_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of merchant profiles; silver keeps only the first version."""
    return later_arrivals.build_profile_history(
        load_layers(spark, data_dir).bronze(MERCHANTS), MERCHANTS
    )


def missed_watchlist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts approved without an alert because silver missed a suspension or risk increase."""
    layers = load_layers(spark, data_dir)
    return later_arrivals.compute_missed_watchlist_exposure(
        layers.transactions(),
        layers.merchants(),
        merchant_profile_history(spark, data_dir),
    )


def contact_change_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals in the week after an e-mail or phone change, a sign of account takeover."""
    layers = load_layers(spark, data_dir)
    return later_arrivals.find_withdrawals_after_contact_change(
        layers.transactions(), layers.bronze(USERS)
    )


def anomaly_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest reversal-rate thresholds and minimum volumes as predictors of a high-risk week."""
    return backtest.backtest_thresholds(load_layers(spark, data_dir).transactions())
